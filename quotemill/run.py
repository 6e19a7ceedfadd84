"""The logical time of a job run. Jobs never read the system clock, so runs are reproducible."""

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

SCHEDULED_TIME = time(19, 0)


@dataclass(frozen=True)
class Run:
    """A run's load cutoff date (exclusive) and the time of day for its audit timestamps."""

    run_date: date
    run_time: time = SCHEDULED_TIME

    @property
    def timestamp(self) -> Column:
        """The run timestamp as a literal that is independent of the session time zone."""
        run_datetime = datetime.combine(self.run_date, self.run_time)
        return expr(f"TIMESTAMP_NTZ '{run_datetime.isoformat(sep=' ')}'")

    def stamp(self, df: DataFrame) -> DataFrame:
        """Set both audit timestamps of new raw rows to the run timestamp."""
        return df.withColumns(
            dict.fromkeys(("_extracted_at", "_loaded_at"), self.timestamp)
        )

    def dated(self, df: DataFrame) -> DataFrame:
        """Add the `run_date` column used by the archive, quarantine and report tables."""
        return df.withColumn("run_date", lit(self.run_date))
