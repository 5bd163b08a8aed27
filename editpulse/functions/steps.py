"""Chained projections for multi-step computations that reuse intermediate results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_chained_projections(df: DataFrame, *steps: Mapping[str, str]) -> DataFrame:
    """Apply the steps in order, adding or replacing the columns defined by the final step.

    Each step maps column names to SQL expressions over earlier steps and is a separate projection,
    so it is evaluated once. The output goes through a generator to block predicate pushdown, which
    would inline all steps into a single expression that doubles in size with each step.
    """
    *intermediate_steps, final_step = steps
    drop_cols = set(final_step).intersection(df.columns).union(*intermediate_steps)
    for step in intermediate_steps:
        df = df.withColumns({name: F.expr(sql) for name, sql in step.items()})
    passthrough_sql = f"* EXCEPT ({', '.join(sorted(drop_cols))})" if drop_cols else "*"
    output_sql = ", ".join(f"{sql} AS {name}" for name, sql in final_step.items())
    return df.selectExpr(passthrough_sql, f"inline(array(struct({output_sql})))")
