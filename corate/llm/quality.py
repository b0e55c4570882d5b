"""Document quality by weak supervision.

Simple rules each vote for or against a document, or abstain. None is trusted
outright: expectation-maximisation over all documents estimates how often each
rule is right about good and about bad documents, and the rules' joint vote
then gives each document a probability of being good.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.texts import GAP, table
from corate.session import checkpointed

SYMBOLS = "[#*$%&|<>]"

#: (name, condition for a vote against, condition for a vote in favour); neither: the rule abstains.
RULES = (
    ("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.01 * n_words"),
    ("sentences", "n_words >= 20 and n_ends < 0.01 * n_words", "n_ends between 0.02 * n_words and 0.5 * n_words"),
    ("loose marks", "n_marks > 0.15 * n_words", "n_marks < 0.02 * n_words"),
    ("emphasis", "n_emphases > 0.1 * n_words", "n_emphases < 0.01 * n_words"),
    ("word length", "word_chars not between 3 * n_words and 8 * n_words", "word_chars between 4 * n_words and 7 * n_words"),
    ("repeated words", "n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.1 * n_words"),
    ("repeated lines", "n_dup_lines > 0.5 * n_lines", "n_dup_lines < 0.1 * n_lines"),
)
#: Too short or mostly repeated texts fail outright. They teach nothing about the rules: in the estimate
#: they would pass for the bad documents and leave those that the rules are to find among the good.
FAILS = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"
#: Starting beliefs: the share of good documents, and how often a vote is against a good and a bad document.
GOOD, AGAINST_GOOD, AGAINST_BAD = 0.8, 0.05, 0.5
#: The estimate is done when no rate moves by more than this in a round.
SETTLED = 1e-3
#: No rule is taken to vote against more good documents than this, or the two classes could part otherwise.
MOST_AGAINST_GOOD = 0.05
#: Votes that each belief counts for before any document is seen.
PRIOR_VOTES = 2.0


def text_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts over each whole text, null read as empty.

    ``n_repeat_words`` counts the words that lie in a three-word window found
    twice or more in the text. Windows are sorted by a hash with their position
    in its low part, so equal ones are neighbours; their words are then compared.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike("[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.array_remove(F.split("text", GAP), "").alias("words"), lines.alias("lines")
    ).withColumn("n", F.size("words").cast("bigint")).withColumn("low", F.expr("shiftleft(1L, cast(ceil(log2(n + 2)) as int)) - 1")).withColumn("high", F.expr("~low"))
    windows = split.withColumn("windows", F.expr("""
        if(n < 4, cast(array() as array<bigint>), sort_array(transform(sequence(0, cast(n as int) - 3),
            i -> xxhash64(words[i], words[i + 1], words[i + 2]) & high | i)))
    """))
    same = "(x ^ get(windows, {0})) & high = 0 and slice(words, cast(x & low as int) + 1, 3) = slice(words, cast(get(windows, {0}) & low as int) + 1, 3)"
    repeated = windows.withColumn("repeated", F.expr(f"""
        sort_array(transform(filter(windows, (x, k) -> ({same.format("k - 1")}) or ({same.format("k + 1")})), x -> x & low))
    """))
    covered = "aggregate(transform(repeated, (x, k) -> if(k = 0, 3L, least(3L, x - repeated[k - 1]))), 0L, (a, b) -> a + b)"
    count = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("bigint")
    return repeated.select(
        "doc_id", F.col("n").alias("n_words"), F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.expr(covered).alias("n_repeat_words"), F.size("lines").alias("n_lines"),
        count(r"[.!?](?=\s|$)").alias("n_ends"), count(r"[!?]{2}").alias("n_emphases"),
        count(r"\s[^\p{L}\p{N}\s]+(?=\s)").alias("n_marks"),
    )


def vote(against: str, favour: str) -> Column:
    return F.when(F.expr(against), -1).when(F.expr(favour), 1).otherwise(0)


def probability(good: float, beliefs: list[tuple[float, float]]) -> Column:
    """The probability that a document with these ``votes`` is good."""
    # One literal array holds what each vote adds to the log odds: it changes from round to round, the compiled plan does not.
    added = [x for against_good, against_bad in beliefs for x in (log(against_good / against_bad), 0.0, log((1 - against_good) / (1 - against_bad)))]
    weights = F.lit([log(good / (1 - good)), *added])
    return 1 / (1 + F.exp(-sum((weights[F.col("votes")[i] + (3 * i + 2)] for i in range(len(beliefs))), weights[0])))


def estimate(voted: DataFrame, n_rules: int) -> tuple[float, list[tuple[float, float]]]:
    """The share of good documents, and each rule's rate of votes against good and bad ones.

    Documents with equal votes are counted once and together, so each round
    works on at most 3 ** n_rules rows, whatever the number of documents.
    """
    ballots = checkpointed(voted.groupBy("votes").agg(F.count("*").alias("n")).coalesce(1))
    good, beliefs = GOOD, [(AGAINST_GOOD, AGAINST_BAD)] * n_rules
    moved = 1.0
    while moved > SETTLED:
        p = ballots.withColumn("good", F.col("n") * probability(good, beliefs)).withColumn("bad", F.col("n") - F.col("good"))
        sums = [F.sum(F.when(test, F.col(c)).otherwise(0.0)) for i in range(n_rules) for c in ("good", "bad") for test in (F.col("votes")[i] < 0, F.col("votes")[i] != 0)]
        good_n, n, *s = p.agg(F.sum("good"), F.sum("n"), *sums).first()
        if not n:
            break
        rate = lambda against, all_, belief: (against + PRIOR_VOTES * belief) / (all_ + PRIOR_VOTES)
        before = [good, *(x for b in beliefs for x in b)]
        good = (good_n + PRIOR_VOTES * GOOD) / (n + PRIOR_VOTES)
        beliefs = [(min(MOST_AGAINST_GOOD, rate(s[4 * i], s[4 * i + 1], AGAINST_GOOD)), rate(s[4 * i + 2], s[4 * i + 3], AGAINST_BAD)) for i in range(n_rules)]
        moved = max(abs(a - b) for a, b in zip(before, [good, *(x for b in beliefs for x in b)], strict=True))
    return good, beliefs


def judge_quality(docs: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, fails: str = FAILS) -> DataFrame:
    """One row for each row of ``docs``: doc_id, the counts, ``failed``, ``votes``, ``quality`` and ``good``.

    ``failed`` is the SQL condition ``fails`` on the counts. ``quality`` is the
    probability, by the votes, that the document is good, and ``good`` says whether it
    is at least one half and the document hasn't failed. Only ``doc_id`` and ``text``
    are read. An empty text has no words: rules that compare counts with zero words
    vote as written. Repeated rows count and are judged each. An empty table gives no rows.
    """
    voted = text_features(docs).withColumns({"failed": F.expr(fails), "votes": F.array(*(vote(a, f) for _, a, f in rules))})
    voted = checkpointed(voted)
    quality = probability(*estimate(voted.where("not failed"), len(rules)))
    return voted.withColumn("quality", quality).withColumn("good", ~F.col("failed") & (F.col("quality") >= 0.5))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document."""
    return judge_quality(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.col("failed").alias("base_failed"), F.col("good").alias("kept"), "quality",
    )
