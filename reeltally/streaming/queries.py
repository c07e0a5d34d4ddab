"""Run the streaming jobs on historical data from a data folder. Each writes its tables to a new work folder."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.scratch import create_work_folder
from reeltally.sources.archive import unpacked
from reeltally.sources.tables import read_tables, table_path
from reeltally.streaming.charts import TopMovieHistory, TrendingMovies
from reeltally.streaming.deliveries import DailyTotals, RatingDeduplicator
from reeltally.streaming.job import StreamJob
from reeltally.streaming.sessions import RatingSessions
from reeltally.streaming.text import LiveWordCount, RatingFileIngest
from reeltally.streaming.totals import LiveAudienceStats, LiveGenreStats, LiveMovieStats
from reeltally.streaming.votes import LiveVoteStats
