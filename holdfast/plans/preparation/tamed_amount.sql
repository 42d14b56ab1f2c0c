CASE WHEN skew_score THEN ln(1 + amount) WHEN fattail_score THEN asinh(amount) ELSE amount END
