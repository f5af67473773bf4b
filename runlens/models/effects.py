"""Out-of-fold target encoding: a category's effect is its smoothed mean residual.

Runs are assigned to folds by ID, and each row's effect is computed from the other folds only, which prevents
target leakage. Effects are stored in a lookup table keyed by category, so cardinality is not limited, and the
join is skew-safe, so frequent categories do not become hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.sql import exprs
from runlens.operators.salting import join_lookup_table
from runlens.sources.workspace import stage

FOLDS = 5

_FOLD = f"CAST(pmod(run_id, {FOLDS}) AS int)"

# One fold is held out from training for model evaluation.
IS_HELD_OUT = f"({_FOLD} = 0)"


def category_key(*columns: str) -> str:
    """Return SQL for a null-safe composite string key over ``columns``."""
    return f"to_json(struct({', '.join(columns)}))"


def with_effect(
    df: DataFrame, output_col: str, residual_sql: str, prior: int, by: Sequence[str]
) -> DataFrame:
    """Add ``output_col`` with the out-of-fold effect of the ``by`` columns, or 0 if any of them is null.

    ``residual_sql`` computes observed minus expected outcome and must be null for rows excluded from training.
    Each category is smoothed with ``prior`` extra zero residuals, which shrinks rare categories toward 0.
    """
    fold_stats = (
        df.selectExpr(*by, f"{_FOLD} AS fold", f"{residual_sql} AS residual")
        .filter("residual IS NOT NULL")
        .groupBy(*by, "fold")
        .agg(*exprs("sum(residual) AS total", "count(*) AS size"))
    )
    mean_exprs = (
        f"sum(IF(fold = {fold}, 0, total)) / (sum(IF(fold = {fold}, 0, size)) + {prior})"
        for fold in range(FOLDS)
    )
    effects = stage(
        fold_stats.groupBy(*by).agg(
            F.expr(f"array({', '.join(mean_exprs)}) AS by_fold")
        )
    )
    return join_lookup_table(df, effects, by, "run_id", "left").selectExpr(
        *df.columns, f"coalesce(by_fold[{_FOLD}], 0) AS {output_col}"
    )


def with_context_effect(
    df: DataFrame,
    output_col: str,
    residual_sql: str,
    prior: int,
    by: Sequence[str],
    context: str,
) -> DataFrame:
    """Replace the ``context`` array with ``output_col``, its interaction effect with the ``by`` columns.

    One effect is computed per array element. These effects are correlated, so their sum is divided by the
    square root of their count. Input rows must be unique.
    """
    group_cols = [column for column in df.columns if column != context]
    exploded = df.selectExpr(*group_cols, f"explode_outer({context}) AS element")
    combined_effect = F.expr(f"sum(effect) / sqrt(count(*)) AS {output_col}")
    return (
        with_effect(exploded, "effect", residual_sql, prior, [*by, "element"])
        .groupBy(*group_cols)
        .agg(combined_effect)
    )
