"""Extract recurring fault themes from incident close notes.

Notes are split into phrases on punctuation, stop words and numbers, so that host numbers and timings do not
affect grouping. A note's theme is its highest-scoring recurring phrase. Scoring favours phrases that are rare,
contain a fault keyword and appear early in the note. Greetings and sign-offs are excluded. A theme's causes and
fixes are identified by lift: phrases that are much more frequent in its notes than overall.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.dates import date_of
from milepost.operators.joins import null_safe_join
from milepost.periods import RUN_DATE
from milepost.plans.incidents.records import INCIDENT_KEY, read_clean_records
from milepost.sources.workspace import stage, stage_measured

# English stop words. They act as phrase delimiters and are dropped.
FUNCTION_WORDS = """
    a after again an and are as at be been before but by for from had has have in into is it its of on or
    that the then this through to was we were when while with
""".split()

# Words used in greetings, thanks and sign-offs.
COURTESY_WORDS = """
    afternoon cheers dear evening greetings hello hi morning regards sincerely sorry thank thanks
""".split()

# Boilerplate about how a ticket was reported or closed. A phrase made up only of these words describes no fault.
ROUTINE_WORDS = """
    called caller contacted customer desk issue problem reported reports said says team ticket user users
    cleared closed done duplicate fault fixed found itself no resolved solved
""".split()

# English word stems that indicate a fault, matched as prefixes.
FAULT_STEMS = """
    block broke cannot corrupt crash denied disconnect drop error expire fail fault freez froze hang jam leak lost
    missing offline outage overflow refus reject slow stall stuck timeout unable unavailable unreachable wrong
""".split()


@dataclass(frozen=True)
class ThemeRules:
    """Theme extraction settings. A theme requires ``min_incidents``; ``recent_count`` covers the last ``recent_days``.

    A phrase's score is its inverse document frequency, plus ``fault_bonus`` if it contains a fault keyword,
    multiplied by ``decay`` for each preceding recurring phrase. Each theme lists its top ``related_phrases``
    phrases by frequency (None for all) among those with a lift of at least ``min_lift``.
    """

    min_incidents: int = 5
    fault_bonus: float = 2.0
    decay: float = 0.7
    min_lift: float = 2.0
    related_phrases: int | None = 6
    recent_days: int = 28


def extract_phrases(column: str) -> Column:
    """Split a text column into distinct lowercase phrases, in order of first appearance."""
    normalised = F.regexp_replace(F.lower(column), r"-?[^a-z \p{L}\p{M}'’-]++", " . ")
    delimiter_pattern = rf" ++(?:(?:[.-]|{'|'.join(FUNCTION_WORDS)}) ++)++"
    phrases = F.split(
        F.concat(F.lit(" . "), normalised, F.lit(" . ")), delimiter_pattern
    )
    return F.array_remove(F.array_distinct(phrases), "")


def assign_themes(incidents: DataFrame, rules: ThemeRules = ThemeRules()) -> DataFrame:
    """Return incidents with non-blank notes, adding ``phrases`` and ``theme`` (null if no theme recurs)."""
    notes = incidents.filter(r"close_notes RLIKE r'\S'").withColumn(
        "phrases", extract_phrases("close_notes")
    )
    notes, metrics = stage_measured(
        notes.select(
            INCIDENT_KEY, "company", "priority", "opened_on_timestamp", "phrases"
        ),
        notes=F.count("*"),
    )
    occurrences = notes.selectExpr(
        INCIDENT_KEY, "posexplode(phrases) AS (place, phrase)"
    )
    has_fault_word = F.col("phrase").rlike(rf"\b(?:{'|'.join(FAULT_STEMS)})")
    is_courtesy = (
        F.col("phrase").rlike(rf"\b(?:{'|'.join(COURTESY_WORDS)})\b") & ~has_fault_word
    )
    is_boilerplate = F.forall(
        F.split("phrase", " +"), lambda word: word.isin(ROUTINE_WORDS)
    )
    recurring = (
        occurrences.groupBy("phrase")
        .count()
        .filter(F.col("count") >= rules.min_incidents)
    )
    recurring = recurring.filter(~is_courtesy & ~is_boilerplate)
    weight = F.log(F.lit(metrics["notes"]) / F.col("count")) + F.when(
        has_fault_word, rules.fault_bonus
    ).otherwise(0)

    # Adjacent phrases with the same frequency are treated as one expression and share a single decay step.
    window = Window.partitionBy(INCIDENT_KEY).orderBy("place")
    weighted = null_safe_join(
        occurrences, recurring.withColumn("weight", weight), "phrase"
    )
    flagged = weighted.withColumn(
        "is_new_turn", F.col("count") != F.lag("count").over(window)
    )
    scored = flagged.withColumn(
        "score",
        F.col("weight") * F.pow(rules.decay, F.count_if("is_new_turn").over(window)),
    )
    candidates = stage(
        scored.groupBy(INCIDENT_KEY).agg(
            F.expr("max_by(phrase, struct(score, -place)) AS theme")
        )
    )
    frequent_themes = (
        candidates.groupBy("theme")
        .count()
        .filter(F.col("count") >= rules.min_incidents)
    )
    return notes.join(
        null_safe_join(candidates, frequent_themes, "theme", "left_semi"),
        INCIDENT_KEY,
        "left",
    )


def summarise_themes(
    incidents: DataFrame, run_date: date, rules: ThemeRules = ThemeRules()
) -> DataFrame:
    """Return one row per theme with its incident, company, P1 and recent counts, and its related phrases.

    Notes without a theme are counted in the null-theme row, so the incident counts sum to the total number of notes.
    """
    incidents, metrics = stage_measured(incidents, incidents=F.count("*"))
    is_recent = date_of("opened_on_timestamp") >= run_date - timedelta(
        days=rules.recent_days
    )
    themes = incidents.groupBy("theme").agg(
        F.expr("count(*) AS incident_count"),
        F.expr("count(DISTINCT company) AS company_count"),
        F.expr("count_if(priority = 'P1') AS p1_count"),
        F.count_if(is_recent).alias("recent_count"),
        F.expr("min(opened_on_timestamp) AS first_opened"),
        F.expr("max(opened_on_timestamp) AS last_opened"),
        F.expr(
            f"max(struct(opened_on_timestamp, {INCIDENT_KEY})).{INCIDENT_KEY} AS example_incident"
        ),
    )

    cooccurrences = (
        incidents.selectExpr("theme", "explode(phrases) AS phrase")
        .groupBy("theme", "phrase")
        .count()
    )
    totals = cooccurrences.groupBy("phrase").agg(F.sum("count").alias("overall"))
    pairs = cooccurrences.filter(
        (F.col("count") >= rules.min_incidents) & (F.col("phrase") != F.col("theme"))
    )
    pairs = null_safe_join(
        null_safe_join(pairs, totals, "phrase"),
        themes.select("theme", "incident_count"),
        "theme",
    )
    high_lift_pairs = pairs.filter(
        f"count / incident_count * {metrics['incidents']} >= {rules.min_lift} * overall"
    )
    rank = F.row_number().over(
        Window.partitionBy("theme").orderBy(F.desc("count"), "phrase")
    )
    ranked = high_lift_pairs.withColumn("rank", rank)
    if rules.related_phrases is not None:
        ranked = ranked.filter(F.col("rank") <= rules.related_phrases)
    related_phrases = ranked.groupBy("theme").agg(
        F.expr(
            "array_join(sort_array(collect_list(struct(rank, phrase))).phrase, '; ') AS related_phrases"
        )
    )
    return themes.join(related_phrases, "theme", "left")


def close_note_themes(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    rules: ThemeRules = ThemeRules(),
) -> DataFrame:
    """List recurring faults as candidates for problem records."""
    return summarise_themes(
        assign_themes(read_clean_records(spark, source_dir), rules), run_date, rules
    )
