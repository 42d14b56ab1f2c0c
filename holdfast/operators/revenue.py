"""Monthly recurring revenue (MRR) over time: movement ledger, monthly bridge and cohort retention.

Each subscription adds a positive delta to its account when it starts and a negative one when it ends. Deltas are
aggregated per account and day before any window function, so a window partition has at most one row per day.
Amounts are decimals so that start and end deltas cancel exactly.
"""

from datetime import date

from pyspark.sql import DataFrame

from holdfast.functions.sql import literal, named_columns

MOVEMENT_TYPES = ("new", "reactivation", "upgrade", "downsell", "churn")

_MRR_ROUNDED_EXPR = "CAST(coalesce(mrr, 0) AS decimal(18, 2))"
_MRR_UNROUNDED_EXPR = "CAST(coalesce(mrr, 0) AS decimal(28, 12))"
_ACCOUNT_DAY_WINDOW = "OVER (PARTITION BY account_id ORDER BY day)"


def build_movement_ledger(subscriptions: DataFrame, last_date: date) -> DataFrame:
    """Return one row per account and day, through `last_date`, on which its active status or MRR changes.

    Each subscription's `mrr` is rounded to cents. The output amounts are decimals.
    """
    movement_expr = """CASE WHEN is_first THEN 'new' WHEN turned = 1 THEN 'reactivation' WHEN turned = -1 THEN 'churn'
                       WHEN amount > 0 THEN 'upgrade' WHEN amount < 0 THEN 'downsell' END"""
    return (
        _aggregate_daily_changes(_changes(subscriptions, _MRR_ROUNDED_EXPR, last_date))
        .select(
            "account_id",
            *named_columns(
                movement_date="day",
                movement=movement_expr,
                mrr_before=f"sum(amount) {_ACCOUNT_DAY_WINDOW} - amount",
                mrr_after=f"sum(amount) {_ACCOUNT_DAY_WINDOW}",
                mrr_change="amount",
            ),
        )
        .filter("movement IS NOT NULL")
    )


def build_monthly_bridge(
    ledger: DataFrame, subscriptions: DataFrame, last_date: date
) -> DataFrame:
    """Return monthly `opening_mrr`, change by movement type and `closing_mrr`, from the first movement to `last_date`.

    `subscribed_mrr` is the total MRR of the subscriptions active on the month's `closing_date`. It is computed
    independently of the ledger for reconciliation, and equals `closing_mrr` if the ledger is correct.
    """
    movement_aggs = {
        f"{movement}_mrr": f"sum(IF(movement = '{movement}', mrr_change, 0))"
        for movement in MOVEMENT_TYPES
    }
    monthly_movements = ledger.groupBy(
        *named_columns(month="trunc(movement_date, 'month')")
    ).agg(*named_columns(**movement_aggs))
    months = monthly_movements.selectExpr("min(month) AS first").selectExpr(
        f"{_explode_months_expr('first', last_date)} AS month"
    )
    net_expr = " + ".join(movement_aggs)
    running_window = "OVER (ORDER BY month)"
    subscribed_mrr = (
        _explode_active_months(subscriptions, last_date)
        .groupBy("month")
        .agg(*named_columns(subscribed_mrr="sum(amount)"))
    )
    amount_exprs = {
        column: f"coalesce({column}, 0)"
        for column in (*movement_aggs, "subscribed_mrr")
    }
    return (
        months.join(monthly_movements, "month", "left")
        .join(subscribed_mrr, "month", "left")
        .select(
            "month",
            *named_columns(
                closing_date=f"least(last_day(month), {literal(last_date)})",
                **amount_exprs,
            ),
        )
        .select(
            "*",
            *named_columns(
                opening_mrr=f"sum({net_expr}) {running_window} - ({net_expr})",
                closing_mrr=f"sum({net_expr}) {running_window}",
            ),
        )
        .select(
            "month",
            "closing_date",
            "opening_mrr",
            *movement_aggs,
            "closing_mrr",
            "subscribed_mrr",
        )
    )


def compute_cohort_retention(subscriptions: DataFrame, last_month: date) -> DataFrame:
    """Compute account and MRR retention at each month end, with accounts cohorted by their first active month."""
    month_end_expr = f"last_day({literal(last_month)})"
    changes = _changes(subscriptions, _MRR_UNROUNDED_EXPR).filter(
        f"day <= {month_end_expr}"
    )
    monthly_changes = _aggregate_daily_changes(
        changes.selectExpr(
            "account_id", "trunc(day, 'month') AS day", "terms", "amount"
        )
    )
    cohort_changes = (
        monthly_changes.selectExpr(
            "*", f"min(day) {_ACCOUNT_DAY_WINDOW} AS cohort_month"
        )
        .groupBy("cohort_month", "day")
        .agg(
            *named_columns(
                joined="count_if(is_first)", turned="sum(turned)", amount="sum(amount)"
            )
        )
    )
    cohort_totals = (
        cohort_changes.selectExpr(
            "*", f"{_explode_months_expr('day', last_month)} AS month"
        )
        .groupBy("cohort_month", "month")
        .agg(
            *named_columns(
                n_accounts="sum(joined)", n_active="sum(turned)", amount="sum(amount)"
            )
        )
        .selectExpr(
            "*",
            "first(amount) OVER (PARTITION BY cohort_month ORDER BY month) AS initial",
        )
    )
    return cohort_totals.selectExpr(
        "cohort_month",
        "int(round(months_between(month, cohort_month))) AS months_since",
        "last_day(month) AS check_date",
        "n_accounts",
        "n_active",
        "n_active / n_accounts AS retention_rate",
        "double(amount) AS active_mrr",
        "IF(round(initial, 2) > 0, double(amount) / double(initial), NULL) AS net_mrr_retention_rate",
    )


def _changes(
    subscriptions: DataFrame, amount_expr: str, last_date: date = date.max
) -> DataFrame:
    """Unpivot start and end dates into deltas to the active subscription count (`terms`) and MRR (`amount`) on `day`."""
    stack_expr = f"stack(2, start_date, 1, {amount_expr}, end_date, -1, -{amount_expr}) AS (day, terms, amount)"
    nonempty_subscriptions = subscriptions.filter(
        "end_date IS NULL OR end_date > start_date"
    )
    return nonempty_subscriptions.selectExpr("account_id", stack_expr).filter(
        f"day <= {literal(last_date)}"
    )


def _aggregate_daily_changes(changes: DataFrame) -> DataFrame:
    """Sum the deltas per account and day. `turned` is 1 when the account becomes active and -1 when it becomes inactive."""
    net_changes = changes.groupBy("account_id", "day").agg(
        *named_columns(terms="sum(terms)", amount="sum(amount)")
    )
    n_active_expr = f"sum(terms) {_ACCOUNT_DAY_WINDOW}"
    return net_changes.select(
        "*",
        *named_columns(
            is_first=f"row_number() {_ACCOUNT_DAY_WINDOW} = 1",
            turned=f"int({n_active_expr} > 0) - int({n_active_expr} - terms > 0)",
        ),
    )


def _explode_active_months(subscriptions: DataFrame, last_date: date) -> DataFrame:
    """Sum MRR by start month and end date, then explode to each `month` on whose closing date that MRR is active."""
    closing_date_expr = f"least(last_day(month), {literal(last_date)})"
    return (
        subscriptions.filter(f"start_date <= {literal(last_date)}")
        .groupBy(*named_columns(first="trunc(start_date, 'month')"), "end_date")
        .agg(*named_columns(amount=f"sum({_MRR_ROUNDED_EXPR})"))
        .selectExpr("*", f"{_explode_months_expr('first', last_date)} AS month")
        .filter(f"end_date IS NULL OR end_date > {closing_date_expr}")
    )


def _explode_months_expr(first_month_col: str, last_date: date) -> str:
    """Build a SQL generator of month start dates from `first_month_col` (itself a month start) through `last_date`."""
    month_diff_expr = f"({last_date.year} - year({first_month_col})) * 12 + {last_date.month} - month({first_month_col})"
    return f"explode(transform(sequence(0, {month_diff_expr}), step -> add_months({first_month_col}, step)))"
