"""Column expression helpers shared by every operator."""

from forgelens.functions.exprs import (
    ascii_lower, cutoff_ts, exact_quantiles, histogram, month_label,
    ratio_round, secs_between, spine, title_case, week_label,
)
