"""Run a streaming job by name on a watched folder."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources.tables import read_tables
from reeltally.streaming.charts import TopMovieHistory, TrendingMovies
from reeltally.streaming.deliveries import DailyTotals, RatingDeduplicator
from reeltally.streaming.job import StreamJob
from reeltally.streaming.recommendations import FreshRecommendations
from reeltally.streaming.sessions import RatingSessions
from reeltally.streaming.text import LiveWordCount, RatingFileIngest
from reeltally.streaming.totals import LiveAudienceStats, LiveGenreStats, LiveMovieStats
from reeltally.streaming.votes import LiveVoteStats

JOBS: dict[str, type[StreamJob]] = {
    "rating-files": RatingFileIngest,
    "word-count": LiveWordCount,
    "movie-stats": LiveMovieStats,
    "genre-stats": LiveGenreStats,
    "audience-stats": LiveAudienceStats,
    "vote-stats": LiveVoteStats,
    "top-movie": TopMovieHistory,
    "trending": TrendingMovies,
    "daily-totals": DailyTotals,
    "first-copies": RatingDeduplicator,
    "sessions": RatingSessions,
    "recommendations": FreshRecommendations,
}


def watch(
    spark: SparkSession,
    *,
    job: str,
    inbox: str,
    folder: str,
    data: str | None = None,
    every: int | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Run a streaming job on the new files in a folder, once or continuously.

    The job resumes from its checkpoint in ``folder``. Jobs that join movies or users read those tables
    from ``data``. Without ``every``, the job processes the available files, stops and returns its result.
    Each micro-batch reads whole files up to ``batch_bytes``, and always at least one file.
    """
    job_class = JOBS[job]
    if job_class.fixed_tables and data is None:
        raise FileNotFoundError(
            f"{job} needs a data folder with {' and '.join(job_class.fixed_tables)}"
        )
    stream_job = job_class(
        spark, folder, **read_tables(spark, data, *job_class.fixed_tables)
    )
    stream = stream_job.source(spark, inbox, batch_bytes=batch_bytes)
    if every:
        stream_job.start(stream, processingTime=f"{every} seconds").awaitTermination()
    else:
        stream_job.catch_up(stream)
    return stream_job.result()
