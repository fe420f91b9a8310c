"""Jobs that export model input to tools outside Spark and import their results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.models.preference import PreferenceModel
from brandloom.operators.candidates import candidate_pairs
from brandloom.operators.examples import parse_examples, with_vectors
from brandloom.operators.layout import FeatureLayout
from brandloom.operators.ordering import number_rows, number_presorted_rows, sort_evenly
from brandloom.operators.pairs import FeatureSet, with_lines
from brandloom.operators.rerank import top_entries
from brandloom.plans.serving import Ranker
from brandloom.session import run_in_parallel
from brandloom.sources import outputs
from brandloom.sources.scratch import staged
from brandloom.sources.tables import Warehouse
from brandloom.sources.text_files import (
    read_blocks,
    read_lines,
    read_scores,
    write_lines,
)

CANDIDATE_TEXT = "candidate_text"
SCORE_TEXT = "score_text"
# Sort key of exported lines, across files in name order. Rows with equal keys have identical lines.
LINE_ORDER = ("userid", "pos", "brand")
IMPORTED_SCORE_DECIMALS = 6


class ScoreFileError(ValueError):
    """Raised when lines and scores can't be matched one to one."""


def export_candidate_vectors(
    warehouse: Warehouse, candidate_lists: DataFrame, features: FeatureSet
) -> DataFrame:
    """Write one unlabelled line per scorable candidate to the candidate_text directory.

    The keys are written to the candidate_vectors table, which is returned. When sorted by
    `LINE_ORDER`, its i-th row corresponds to the i-th line.
    """
    table = warehouse[outputs.CANDIDATE_VECTORS]
    vectors = table.overwrite(
        with_lines(candidate_lists, features, unpack=candidate_pairs)
    )
    write_lines(
        sort_evenly(vectors.drop("is_match"), LINE_ORDER),
        warehouse.root / CANDIDATE_TEXT,
    )
    return vectors


def score_text_files(
    warehouse: Warehouse, model: PreferenceModel, text_dir: str
) -> str:
    """Score unlabelled sparse text from any source, write it to score_text and return that path.

    Read in file name order, the output has one raw score for each line of the files in
    `text_dir`. Raises ScoreFileError, and writes nothing, if a line is empty or malformed.
    """
    score_dir = (warehouse.root / SCORE_TEXT).path
    lines = read_blocks(warehouse.spark, text_dir)
    lines = lines.withColumn("place", F.monotonically_increasing_id())
    parsed = with_vectors(lines, F.col("line"), model.width)
    score = model.score_vector(F.col("feature_indices"), F.col("feature_values"))
    with staged(
        parsed.select("file", "block", "place", score.alias("score"))
    ) as scored:
        malformed = scored.filter("score IS NULL").first()
        if malformed is not None:
            raise ScoreFileError(f"{malformed.file} in {text_dir} has a malformed line")
        sorted_scores = scored.orderBy("file", "block", "place")
        write_lines(sorted_scores.selectExpr("string(score) AS line"), score_dir)
    return score_dir


def attach_scores(vectors: DataFrame, score_dir: str) -> DataFrame:
    """Pair exported candidates with a scorer's bare numbers: line_no, userid, brand, score.

    Raises ScoreFileError if a line is no number or the numbers of lines and keys differ.
    """
    spark = vectors.sparkSession

    def index_keys() -> tuple[DataFrame, int]:
        keys = number_rows(vectors.select(*LINE_ORDER), LINE_ORDER, "place")
        return (
            keys.selectExpr("place + 1 AS line_no", "userid", "brand"),
            vectors.count(),
        )

    def index_scores() -> tuple[DataFrame, int]:
        scores = number_presorted_rows(
            read_scores(spark, score_dir), ["file", "block"], "place"
        )
        scores = scores.selectExpr("place + 1 AS line_no", "score")
        count, invalid_line_no = scores.selectExpr(
            "count(*)", "min(if(score IS NULL, line_no, NULL))"
        ).first()
        if invalid_line_no is not None:
            raise ScoreFileError(
                f"line {invalid_line_no} of the files in {score_dir} is not a number"
            )
        return scores, count

    (keys, key_count), (scores, score_count) = run_in_parallel(
        spark, index_keys, index_scores
    )
    if score_count != key_count:
        raise ScoreFileError(
            f"{score_dir} has {score_count} lines for {key_count} candidates"
        )
    return keys.join(scores, "line_no")


def import_examples(
    warehouse: Warehouse, text_dir: str, layout: FeatureLayout
) -> DataFrame:
    """Parse labelled sparse text into imported_lines, quarantine malformed lines, and
    return all lines.
    """
    parsed = parse_examples(read_lines(warehouse.spark, text_dir), layout.width)
    return outputs.IMPORTED_LINES.store(warehouse, parsed)


def rerank_with_parameters(
    parameters: DataFrame,
    candidate_lists: DataFrame,
    features: FeatureSet,
    catalog: DataFrame,
) -> DataFrame:
    """Return each customer's top entries using an external model (feature_index, weight, factors;
    index -1 is the intercept). Scores are rounded first, so ranks are consistent across systems.
    """
    ranker = Ranker(
        PreferenceModel.from_rows(parameters, features.layout.codes()), features
    )
    scored = ranker.score(candidate_lists).withColumn(
        "score", F.round("score", IMPORTED_SCORE_DECIMALS)
    )
    return top_entries(scored, catalog)
