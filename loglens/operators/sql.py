"""SQL access to the clean table with bound parameters."""

from pyspark.sql import DataFrame, SparkSession

from loglens import settings

# Daily hits per content id of one type; the day and type are bound values.
# Column names resolve case-insensitively, so ``cmsid`` is ``cmsId``.
DAILY_HITS_SQL = """
SELECT dt, cmsid AS cmsId, count(1) AS times
FROM {view}
WHERE dt = :day AND cmstype = :kind
GROUP BY dt, cmsid
"""


def query_access_logs(
    spark: SparkSession,
    clean: DataFrame,
    day: str,
    kind: str = settings.REPORT_KIND,
    view: str = "access_logs",
) -> DataFrame:
    """Daily hits per content id through SQL over ``clean`` registered as ``view``.

    The day is passed as a bound text parameter, never pasted into the
    statement, so a value holding quotes or SQL text matches no row.
    """
    if not view.isidentifier():
        raise ValueError(f"view name must be a plain identifier: {view!r}")
    clean.createOrReplaceTempView(view)
    return spark.sql(DAILY_HITS_SQL.format(view=view), args={"day": day, "kind": kind})
