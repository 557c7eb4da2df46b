"""End-to-end batch jobs over raw basket and user lines.

* :func:`mine_job` - basket lines to the sorted frequent-itemset report
  (``Freq``), setting aside bad lines.
* :func:`mine_rules_job` - basket lines to stored single-consequent rules.
* :func:`recommend_job` - user lines and stored rules to one recommendation
  per user (``Rec``), one text line per user in user order, 0 for none.
* :func:`entry_run` - all three from one input folder.

Every output folder is replaced whole by a rerun (Spark's overwrite commit),
so a run stopped half-way and started again yields the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.formats import join_items
from basketry.operators.mining import MiningResult, mine, report_order
from basketry.operators.ordering import dense_position
from basketry.operators.recommend import recommend
from basketry.operators.rules import association_rules, validate_rules
from basketry.session import cut_lineage, spread
from basketry.sources.lines import read_baskets, read_users, validate_baskets, validate_users
from basketry.sources.store import load_rules, save_quarantine, save_rules
from basketry.sources.textfiles import read_numbered_lines, read_ordered_lines, write_ordered_lines

# Thresholds the jobs run with: support 0.092 and confidence 0.8.
JOB_MIN_SUPPORT = 0.092
JOB_MIN_CONFIDENCE = 0.8

BASKET_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING"
USER_LINES_SCHEMA = "user_no BIGINT, file_name STRING, line_no BIGINT, line STRING"


def read_basket_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw basket lines read with their fixed schema (nothing inferred)."""
    return spread(spark.read.schema(BASKET_LINES_SCHEMA).parquet(path))


def read_user_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw user lines read with their fixed schema (nothing inferred)."""
    return spread(spark.read.schema(USER_LINES_SCHEMA).parquet(path))


def report_lines(result: MiningResult) -> DataFrame:
    """``items, line``: each itemset as ``i1 ... ik: freq``, rarest single item first."""
    ordered = report_order(result.itemsets, result.singles)
    line = F.concat(join_items(F.col("ordered"), " "), F.lit(": "), F.col("freq").cast("string"))
    return ordered.select("items", "ordered", "freq", line.alias("line"))


def sorted_report(result: MiningResult) -> DataFrame:
    """``position, line``: report lines sorted ascending by code point."""
    return dense_position(report_lines(result).select("line"), [F.col("line")])


@dataclass
class MineOutcome:
    report: DataFrame  # position, line as read back from the Freq folder
    mining: MiningResult
    rejected: DataFrame


def mine_basket_lines(basket_lines: DataFrame, min_support: float = JOB_MIN_SUPPORT) -> tuple[MiningResult, DataFrame]:
    """Mine the valid baskets of raw lines; also return the rejected lines."""
    rejected = validate_baskets(basket_lines)
    baskets = read_baskets(basket_lines)
    return mine(baskets, min_support), rejected


def mine_job(basket_lines: DataFrame, freq_dir: str, quarantine_dir: str | None = None,
             min_support: float = JOB_MIN_SUPPORT, mining: MiningResult | None = None) -> MineOutcome:
    """Mine every frequent itemset and write the sorted report to ``freq_dir``."""
    spark = basket_lines.sparkSession
    rejected = validate_baskets(basket_lines)
    if quarantine_dir:
        save_quarantine(rejected, quarantine_dir)
    if mining is None:
        mining = mine(read_baskets(basket_lines), min_support)
    write_ordered_lines(sorted_report(mining), freq_dir)
    return MineOutcome(read_ordered_lines(spark, freq_dir), mining, rejected)


@dataclass
class RulesOutcome:
    rules: DataFrame  # as read back from the rule store
    n_itemsets: int
    n_rules: int
    mining: MiningResult


def mine_rules_job(basket_lines: DataFrame, rules_dir: str, min_support: float = JOB_MIN_SUPPORT,
                   min_confidence: float = JOB_MIN_CONFIDENCE, mining: MiningResult | None = None) -> RulesOutcome:
    """Mine, derive rules at ``min_confidence`` and store them in ``rules_dir``.

    Fails if any rule's antecedent holds its consequent.
    """
    spark = basket_lines.sparkSession
    if mining is None:
        mining = mine(read_baskets(basket_lines), min_support)
    rules = validate_rules(association_rules(mining.itemsets, min_confidence))
    save_rules(rules, rules_dir)
    stored = load_rules(spark, rules_dir, mining.itemsets.schema["items"].dataType.elementType)
    return RulesOutcome(stored, mining.itemsets.count(), stored.count(), mining)


def recommendation_lines(recs: DataFrame, user_id: str = "user_no") -> DataFrame:
    """``position, line``: one line per user in user order, the item or ``0`` for none."""
    line = F.coalesce(F.col("item").cast("string"), F.lit("0"))
    return dense_position(recs.select(user_id, line.alias("line")), [F.col(user_id)]).select("position", "line")


@dataclass
class RecommendOutcome:
    recommendations: DataFrame  # user_no, item
    written: DataFrame  # position, line as read back from the Rec folder
    rejected: DataFrame


def recommend_job(user_lines: DataFrame, rules_dir: str, rec_dir: str,
                  quarantine_dir: str | None = None) -> RecommendOutcome:
    """Recommend to every well-formed user line from the stored rules and write ``Rec``."""
    spark = user_lines.sparkSession
    rejected = validate_users(user_lines)
    if quarantine_dir:
        save_quarantine(rejected, quarantine_dir)
    rules = load_rules(spark, rules_dir)
    users = read_users(user_lines)
    recs = cut_lineage(recommend(users, rules, "user_no"))
    write_ordered_lines(recommendation_lines(recs), rec_dir)
    return RecommendOutcome(recs, read_ordered_lines(spark, rec_dir), rejected)


def entry_run(spark: SparkSession, input_dir: str, output_dir: str, work_dir: str,
              min_support: float = JOB_MIN_SUPPORT, min_confidence: float = JOB_MIN_CONFIDENCE) -> DataFrame:
    """Run mining, rule storage and recommendation from one input folder.

    Reads ``basket_lines`` and ``user_lines`` tables from ``input_dir``; writes
    ``Freq`` and ``Rec`` under ``output_dir``, the rules and the quarantine of
    rejected lines (line id and reason) under ``work_dir``.  Returns
    ``output, lines``: the number of lines or rows written to each.
    """
    root_in = input_dir.rstrip("/")
    baskets = read_basket_lines(spark, f"{root_in}/basket_lines.parquet")
    users = read_user_lines(spark, f"{root_in}/user_lines.parquet")
    return run_lines(baskets, users, output_dir, work_dir, min_support, min_confidence)


def text_files_run(spark: SparkSession, input_dir: str, output_dir: str, work_dir: str,
                   min_support: float = JOB_MIN_SUPPORT, min_confidence: float = JOB_MIN_CONFIDENCE) -> DataFrame:
    """The same run from the raw text files ``D.dat`` (baskets) and ``U.dat`` (users) in ``input_dir``.

    Each is one file or a folder of part files.  A line's id is its position
    in file order; the outputs are those of :func:`entry_run`.
    """
    root_in = input_dir.rstrip("/")
    file_name = F.element_at(F.split("file_path", "/"), -1).alias("file_name")

    def lines(name: str, id_col: str) -> DataFrame:
        numbered = read_numbered_lines(spark, f"{root_in}/{name}")
        return numbered.select(F.col("position").alias(id_col), file_name, "line_no", "line")

    return run_lines(lines("D.dat", "line_id"), lines("U.dat", "user_no"), output_dir, work_dir,
                     min_support, min_confidence)


def run_lines(baskets: DataFrame, users: DataFrame, output_dir: str, work_dir: str,
              min_support: float, min_confidence: float) -> DataFrame:
    """Mine basket lines, store the rules and recommend to user lines; see :func:`entry_run`."""
    spark = baskets.sparkSession
    root_out, root_work = output_dir.rstrip("/"), work_dir.rstrip("/")
    mined = mine_job(baskets, f"{root_out}/Freq", min_support=min_support)
    ruled = mine_rules_job(baskets, f"{root_work}/rules", min_confidence=min_confidence, mining=mined.mining)
    recs = recommend_job(users, f"{root_work}/rules", f"{root_out}/Rec")

    quarantine = mined.rejected.select(
        F.lit("basket").alias("source"), F.col("line_id").alias("id"), "file_name", "line_no", "line", "reason"
    ).unionByName(
        recs.rejected.select(
            F.lit("user").alias("source"), F.col("user_no").alias("id"), "file_name", "line_no", "line", "reason"
        )
    )
    save_quarantine(quarantine, f"{root_work}/quarantine")

    counts = [
        ("Freq", mined.report.count()),
        ("rules", ruled.n_rules),
        ("Rec", recs.written.count()),
        ("quarantine", spark.read.parquet(f"{root_work}/quarantine").count()),
    ]
    return spark.createDataFrame(counts, "output string, lines bigint")
