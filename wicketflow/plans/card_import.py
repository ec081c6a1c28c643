"""Jobs that import season cards into the career tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, when

from wicketflow.functions.rates import total
from wicketflow.operators.cards import (
    CARD_COLUMNS,
    select_discipline_cards,
    parse_cards,
)
from wicketflow.operators.careers import career_columns, careers_from_cards
from wicketflow.operators.joins import null_safe_join, union_all
from wicketflow.plans.careers import rebuild_careers
from wicketflow.runtime import run_concurrently, materialize
from wicketflow.schemas import BATTING, BOWLING, DISCIPLINES, RATE_TYPE, Discipline
from wicketflow.sources.cards import read_card_lines
from wicketflow.storage import Location, Store, open_store, read_table, replace_table

log = logging.getLogger(__name__)


def import_cards(
    cards: DataFrame, store: Store, discipline: Discipline, true_overs: bool = False
) -> dict[str, int]:
    """Aggregate ``cards`` into careers and upsert them into the store's career table.

    Imported stats overwrite the stored values rather than adding to them, so the import is
    idempotent. Only the minimum rate, which cards do not provide, is preserved. Cards without a
    name are dropped and their count is logged. Returns the counts of cards read and dropped, and
    of careers updated and inserted.
    """
    table = store.table(discipline.careers)
    careers = careers_from_cards(cards, discipline, true_overs)
    if table.exists():
        existing_cols = (
            discipline.name,
            discipline.career_least_rate,
            lit(True).alias("was_stored"),
        )
        careers = careers.join(
            table.read().select(*existing_cols), discipline.name, "left"
        )
    else:
        min_rate = lit(None).cast(RATE_TYPE).alias(discipline.career_least_rate)
        careers = careers.select("*", min_rate, lit(False).alias("was_stored"))
    imported = materialize(careers.fillna({"was_stored": False}))
    has_name = isnotnull(discipline.name)
    table.upsert(imported.where(has_name).select(career_columns(discipline)))

    card_count = col(discipline.career_appearances)
    counts = imported.agg(
        total(card_count).alias("cards"),
        total(when(~has_name, card_count)).alias("nameless_cards"),
        count_if("was_stored").alias("updated"),
        count_if(has_name & ~col("was_stored")).alias("inserted"),
    ).first()
    log.info(
        "Dropped %d %s cards for lack of a name.",
        counts.nameless_cards,
        discipline.label,
    )
    return counts.asDict()


def _ensure_career_table(
    spark: SparkSession,
    source: Location,
    target: Location | None,
    discipline: Discipline,
) -> Store:
    """Return the target store, building its career table from the source windows if missing."""
    store = open_store(spark, target)
    if not store.table(discipline.careers).exists():
        rebuild_careers(spark, source, store, discipline)
    return store


def _import_card_table(
    spark: SparkSession,
    source: Location,
    target: Location | None,
    discipline: Discipline,
    true_overs: bool = False,
) -> DataFrame:
    cards = read_table(spark, source, discipline.cards)
    store = _ensure_career_table(spark, source, target, discipline)
    import_cards(cards, store, discipline, true_overs)
    return store.read(discipline.careers)


def import_batting_cards(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Upsert careers from the batting cards into ``batch_batting_analysis`` and return the table.

    Card stats overwrite a player's stored stats; other players are unchanged. If the target table
    does not exist, it is first built from the source windows.
    """
    return _import_card_table(spark, source, target, BATTING)


def import_bowling_cards(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    true_overs: bool = False,
) -> DataFrame:
    """Upsert careers from the bowling cards into ``batch_bowling_analysis`` and return the table.

    Card stats overwrite a bowler's stored stats; other bowlers are unchanged. If the target table
    does not exist, it is first built from the source windows. With ``true_overs``, 3.4 overs is
    parsed as 22 balls instead of as a plain decimal.
    """
    return _import_card_table(spark, source, target, BOWLING, true_overs)


def _parse_and_flag_cards(lines: DataFrame, target: Location | None) -> DataFrame:
    is_flagged = col("status") != "ok"
    cards = materialize(
        parse_cards(lines).withColumn("line_text", when(is_flagged, col("line_text")))
    )
    audit_cols = ("line_id", "file_name", "line_no", "status", "line_text")
    replace_table(
        target, "flagged_card_lines", cards.where(is_flagged).select(*audit_cols)
    )
    return cards.select(CARD_COLUMNS)


def read_card_files(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Parse raw card files with varying layouts into typed records, each with a status.

    Flagged lines are written to ``flagged_card_lines`` with their file name, line number and text.
    """
    return _parse_and_flag_cards(read_table(spark, source, "card_lines"), target)


def _summarize_import(
    counts: dict[str, int], store: Store, discipline: Discipline
) -> DataFrame:
    return store.read(discipline.careers).agg(
        lit(discipline.label).alias("card_kind"),
        *[lit(count).cast("long").alias(name) for name, count in counts.items()],
        F.count(discipline.name).alias("players_after"),
        total(discipline.career_total).alias("total_after"),
    )


def _import_lines(lines: DataFrame, store: Store, true_overs: bool) -> DataFrame:
    cards = _parse_and_flag_cards(lines, store)

    def import_discipline(discipline: Discipline) -> DataFrame:
        counts = import_cards(
            select_discipline_cards(cards, discipline), store, discipline, true_overs
        )
        return _summarize_import(counts, store, discipline)

    return union_all(run_concurrently(store.spark, import_discipline, DISCIPLINES))


def card_import_run(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    true_overs: bool = False,
) -> DataFrame:
    """Import the raw card files in ``card_lines`` into both career tables and verify the load.

    Returns one row per discipline with the counts of cards read and dropped, the counts of careers
    updated and inserted, and the written table's player count and total runs or wickets.
    """
    lines = read_table(spark, source, "card_lines")
    store = open_store(spark, target)
    run_concurrently(
        spark,
        lambda discipline: _ensure_career_table(spark, source, store, discipline),
        DISCIPLINES,
    )
    return _import_lines(lines, store, true_overs)


def import_card_files(
    spark: SparkSession,
    batting_path: str,
    bowling_path: str,
    target: Location,
    true_overs: bool = False,
) -> DataFrame:
    """Import CSV files as in :func:`card_import_run`. Writes nothing if either path is missing."""
    lines = read_card_lines(spark, batting_path, bowling_path)
    return _import_lines(lines, open_store(spark, target), true_overs)


def corrected_career_rates(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Build both career tables with corrected rates and compare them with the default rates.

    Strike rates are weighted by balls faced, and overs on cards are converted to balls. The
    ``source`` column is ``cards`` if the player has any cards and ``windows`` otherwise.
    """
    corrected_store = open_store(spark, target)
    default_store = open_store(spark, None)

    def compare_rates(discipline: Discipline) -> DataFrame:
        cards = read_table(spark, source, discipline.cards)
        name_col = discipline.name

        def build_rates(store: Store) -> DataFrame:
            rebuild_careers(
                spark,
                source,
                store,
                discipline,
                weigh_by_balls=store is corrected_store,
            )
            import_cards(cards, store, discipline, true_overs=store is corrected_store)
            return store.read(discipline.careers).select(
                name_col, discipline.career_rate
            )

        default_rates, corrected_rates = run_concurrently(
            spark, build_rates, (default_store, corrected_store)
        )
        comparison = null_safe_join(
            default_rates.toDF(name_col, "default_rate"),
            corrected_rates.toDF(name_col, "corrected_rate"),
            [name_col],
            "inner",
        )
        card_players = (
            cards.where(col(name_col) != "")
            .groupBy(name_col)
            .agg(lit("cards").alias("source"))
        )
        return comparison.join(card_players, name_col, "left").select(
            lit(discipline.label).alias("discipline"),
            col(name_col).alias("player_name"),
            coalesce("source", lit("windows")).alias("source"),
            "default_rate",
            "corrected_rate",
        )

    return union_all(run_concurrently(spark, compare_rates, DISCIPLINES))
