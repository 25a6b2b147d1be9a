"""Pack the passthrough columns of a wide table into one struct while transformations run.

Above ``spark.sql.codegen.maxFields`` columns Spark disables whole-stage codegen, so every projection
and join copies each row field by field. A struct is copied as one block of bytes.
"""

from collections.abc import Callable, Iterable
from itertools import groupby

from pyspark.sql import DataFrame

from txnsieve.functions.columns import quoted

CODEGEN_MAX_FIELDS_SETTING = "spark.sql.codegen.maxFields"


def transform_wide(
    df: DataFrame, used_cols: Iterable[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which must read and write only ``used_cols`` and preserve all other columns.

    Only the longest contiguous run of passthrough columns is packed, which preserves column order.
    """
    used_cols = {name.lower() for name in used_cols}
    runs = [
        list(run)
        for is_used, run in groupby(df.columns, lambda name: name.lower() in used_cols)
        if not is_used
    ]
    passthrough_cols = max(runs, key=len, default=[])
    if len(passthrough_cols) <= int(
        df.sparkSession.conf.get(CODEGEN_MAX_FIELDS_SETTING)
    ):
        return transform(df)

    # Name the struct after its first column to avoid name collisions.
    alias = passthrough_cols[0]
    dropped = set(passthrough_cols[1:])
    struct_sql = (
        f"struct({', '.join(map(quoted, passthrough_cols))}) AS {quoted(alias)}"
    )
    result = transform(
        df.selectExpr(
            *(
                struct_sql if c == alias else quoted(c)
                for c in df.columns
                if c not in dropped
            )
        )
    )
    # Unpack with a generator, because the optimizer would push down a field projection and undo the packing.
    return result.selectExpr(
        *(
            f"inline(array({quoted(c)}))" if c == alias else quoted(c)
            for c in result.columns
        )
    )
