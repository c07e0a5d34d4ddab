"""Generate all six reports in a single resumable run that reads the rating files once."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from reeltally import filesystem
from reeltally.concurrency import run_concurrently
from reeltally.functions.scores import sum_totals, round_score, totals
from reeltally.operators.dimensions import user_demographics
from reeltally.operators.joins import lookup
from reeltally.plans.audiences import AUDIENCE, age_band_means, gender_means
from reeltally.plans.genres import genre_stats_from_totals
from reeltally.plans.movies import select_top_movie, movie_stats_from_totals
from reeltally.reports import layouts
from reeltally.reports.jobs import word_count_report
from reeltally.scratch import materialize, scope
from reeltally.sinks.files import write_report
from reeltally.sources.parsing import (
    MOVIE_COLUMNS,
    RATING_COLUMNS,
    classify_ratings,
    filter_accepted,
    read_movies,
    read_users,
)
from reeltally.sources.text_files import Paths, as_list, read_lines

RATING_REPORTS = (
    "movie_rating_report",
    "top_movie_report",
    "genre_rating_report",
    "gender_rating_report",
    "age_band_rating_report",
)
WORD_REPORT = "word_count_report"


def _require_inputs(spark: SparkSession, **inputs: Paths) -> None:
    missing = [
        f"{name}: {path}"
        for name, paths in inputs.items()
        for path in as_list(paths)
        if not filesystem.expand_glob(spark, path)
    ]
    if missing:
        raise FileNotFoundError(f"missing input ({', '.join(missing)})")


def _summarize(spark: SparkSession, ratings: Paths, users: Paths) -> DataFrame:
    """Pre-aggregate the rating files by movie and audience, as the shared input of all rating reports.

    Alongside the raw totals, the ``complete`` struct totals the rounded ratings from lines with no missing fields.
    """
    accepted_ratings = filter_accepted(
        classify_ratings(read_lines(spark, ratings, named=False))
    )
    raters = user_demographics(read_users(spark, users)).withColumn("listed", lit(True))
    score_if_complete = when(
        col("field_count") >= len(RATING_COLUMNS), round_score(col("rating"))
    )
    segments = lookup(accepted_ratings, raters, "user_id", "left").groupBy(
        "movie_id", "listed", *AUDIENCE
    )
    return segments.agg(*totals(), struct(*totals(score_if_complete)).alias("complete"))


def _rating_reports(summary: DataFrame, movies: Paths) -> Mapping[str, DataFrame]:
    catalog = read_movies(summary.sparkSession, movies)
    complete_totals = summary.select("movie_id", "complete.*").filter(
        "rating_count > 0"
    )
    stats = movie_stats_from_totals(
        complete_totals.groupBy("movie_id").agg(*sum_totals()),
        movies=read_movies(summary.sparkSession, movies, min_fields=len(MOVIE_COLUMNS)),
    )
    reports = (
        layouts.movie_lines(stats),
        layouts.top_movie_lines(select_top_movie(stats)),
        layouts.genre_lines(genre_stats_from_totals(summary, movies=catalog)),
        layouts.gender_lines(gender_means(summary.filter("listed"), movies=catalog)),
        layouts.age_band_lines(age_band_means(summary, movies=catalog)),
    )
    return dict(zip(RATING_REPORTS, reports))


def _write_rating_reports(
    summary: DataFrame, movies: Paths, output: str, names: Sequence[str]
) -> None:
    with scope(summary.sparkSession):
        reports = _rating_reports(materialize(summary, "rating_summary"), movies)
        writes = [
            partial(write_report, reports[name], f"{output}/{name}", replace=True)
            for name in names
        ]
        run_concurrently(summary.sparkSession, writes)


def _measure_report_size(
    spark: SparkSession, report_name: str, report_dir: str
) -> DataFrame:
    return spark.read.text(filesystem.escape_glob(report_dir), lineSep="\n").agg(
        lit(report_name).alias("report"),
        count("*").alias("line_count"),
        zeroifnull(F.sum(octet_length("value"))).alias("byte_count"),
    )


def all_reports_run(
    spark: SparkSession,
    *,
    ratings: Paths,
    movies: Paths,
    users: Paths,
    text: Paths,
    output: str,
) -> DataFrame:
    """Write each report to ``<output>/<report name>`` and return their line and byte counts.

    Nothing is written if an input is missing. Reports completed by a previous run are skipped, and
    the rest are written concurrently, overwriting any partial output.
    """
    _require_inputs(spark, ratings=ratings, movies=movies, users=users, text=text)
    steps = []
    if pending := [
        name
        for name in RATING_REPORTS
        if not filesystem.has_success_marker(spark, f"{output}/{name}")
    ]:
        steps.append(
            partial(
                _write_rating_reports,
                _summarize(spark, ratings, users),
                movies,
                output,
                pending,
            )
        )
    if not filesystem.has_success_marker(spark, f"{output}/{WORD_REPORT}"):
        steps.append(
            partial(
                word_count_report,
                spark,
                text=text,
                output=f"{output}/{WORD_REPORT}",
                replace=True,
            )
        )
    run_concurrently(spark, steps)
    sizes = [
        _measure_report_size(spark, name, f"{output}/{name}")
        for name in (*RATING_REPORTS, WORD_REPORT)
    ]
    return reduce(DataFrame.union, sizes)
