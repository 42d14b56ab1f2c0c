"""Checkpoints and temporary tables for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from holdfast.functions.sql import named_columns, quoted, total
from holdfast.sources.files import TemporaryHadoopDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the shared scratch directory, setting it as the checkpoint directory if none is set.

    In local mode, falls back to a temporary directory that is deleted on process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="holdfast-")
        atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, to avoid recomputation or keep its partitioning stable."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


class ScratchTable:
    """A temporary Parquet table in the scratch directory, with aggregates observed during the write.

    Unlike a checkpoint, it is compressed, supports column pruning and can be deleted right after its last use,
    which suits iterative algorithms. Exposes the row count as `n_rows` and the estimated in-memory size as `n_bytes`.
    """

    def __init__(self, rows: DataFrame, **aggregates: str):
        spark = rows.sparkSession
        observation = Observation()
        self.folder = TemporaryHadoopDirectory(spark, get_scratch_dir(spark))
        self.path = self.folder.path("rows")
        row_size_expr = total(
            [
                _byte_size_expr(quoted(field.name), field.dataType)
                for field in rows.schema
            ]
        )
        agg_columns = named_columns(
            n_rows="count(*)",
            n_bytes=f"coalesce(sum({row_size_expr}), 0)",
            **aggregates,
        )
        rows.observe(observation, *agg_columns).write.parquet(self.path)
        self.rows = spark.read.schema(rows.schema).parquet(self.path)
        self.aggregates = observation.get
        self.n_rows, self.n_bytes = (
            self.aggregates["n_rows"],
            self.aggregates["n_bytes"],
        )


def discard(*tables: ScratchTable) -> None:
    """Delete the files of scratch tables that will not be read again."""
    for table in tables:
        table.folder.remove()


def _byte_size_expr(value_expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"(8L + coalesce(octet_length({value_expr}), 0))"
    if isinstance(data_type, StructType):
        return total(
            [
                "8L",
                *(
                    _byte_size_expr(
                        f"{value_expr}.{quoted(field.name)}", field.dataType
                    )
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size_expr = _byte_size_expr("element", data_type.elementType)
        if "element" not in element_size_expr:
            return (
                f"(16L + coalesce(array_size({value_expr}), 0) * {element_size_expr})"
            )
        return f"coalesce(aggregate({value_expr}, 16L, (so_far, element) -> so_far + {element_size_expr}), 8L)"
    return "8L"
