"""How text filters interact: what each removes in every order of application.

Each document is reduced to a mask of the filters it fails. Documents with the
same part and mask are counted together, which leaves at most 32
cells per part at any size of the corpus. Each cell is then folded over
all orders of the filters with ``transform`` and ``aggregate``: a step removes
the cell if its filter is the first of the order that the cell fails. That gives
one weighted struct per order and step, and the arrays of a part are added up
element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyward.functions.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
COPY = "E"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_failures(text: Column) -> dict[str, Column]:
    """What each filter on single texts rejects; a null text is an empty one.

    A: fewer than 50 words. B: under 65 % of the words differ. C: over 5 % of
    the characters are upper-case ASCII letters. D: one of ``# $ % & * |`` occurs.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < 50,
            "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
            "C": capitals.cast("bigint") * 100 > F.length(text).cast("bigint") * 5,
            "D": text.rlike("[#$%&*|]")}


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by part and failed filters: part, failed, n, good, toxic.

    ``failed`` is a string of filter letters. Filter E fails every document
    whose text also stands under a smaller id. Equal texts fail the same other
    filters, so no row has to learn who comes first: the first document of each
    text is counted apart, and the others are what is left.
    """
    text = F.coalesce("text", F.lit(""))
    letters = [F.when(fails, F.lit(name)).otherwise(F.lit("")) for name, fails in text_failures(F.col("text")).items()]
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"),
                       F.concat(*letters).alias("failed"))
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        *(F.max(F.when(F.col(name) == 1, 1).otherwise(0)).alias(mark) for name, mark in (("quality", "good"), ("toxic", "toxic"))))
    rows = stored(rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "failures")
    firsts = (rows.groupBy("digest")
              .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", "failed", "good", "toxic")).alias("first"))
              .select("first.*"))

    def counted(frame: DataFrame, copy: str, sign: int) -> DataFrame:
        sums = [(F.sum(x) * sign).alias(name) for x, name in ((F.lit(1), "n"), ("good", "good"), ("toxic", "toxic"))]
        return frame.groupBy("part", F.concat("failed", F.lit(copy)).alias("failed")).agg(*sums)

    firsts = stored(counted(firsts, "", 1), "firsts")
    taken = firsts.select("part", F.concat("failed", F.lit(COPY)).alias("failed"), *(-F.col(x) for x in ("n", "good", "toxic")))
    cells = counted(rows, COPY, 1).union(taken).union(firsts)
    return cells.groupBy("part", "failed").agg(*(F.sum(x).alias(x) for x in ("n", "good", "toxic")))


def _folded(orders: Column, steps: int) -> Column:
    """What a cell adds to every order and step: one array of COUNTS structs."""
    kind = "array<struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">>"

    def fold(order: Column) -> Column:
        def step(state: Column, k: Column) -> Column:
            letter = F.substring(order, k, F.lit(1))
            fails, alive = F.contains("failed", letter), state["alive"]
            weights = {"kept": alive & ~fails, "removed": alive & fails, "redundant": ~alive & fails,
                       "unique_fails": F.col("failed") == letter, "good_lost": alive & fails, "toxic_lost": alive & fails}
            amounts = {"good_lost": "good", "toxic_lost": "toxic"}
            added = F.struct(*(F.when(holds, F.col(amounts.get(name, "n"))).otherwise(F.lit(0)).cast("bigint").alias(name)
                               for name, holds in weights.items()))
            return F.struct((alive & ~fails).alias("alive"), F.concat(state["steps"], F.array(added)).cast(kind).alias("steps"))

        start = F.struct(F.lit(True).alias("alive"), F.array().cast(kind).alias("steps"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda state: state["steps"])

    return F.flatten(F.transform(orders, fold))


def _added(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: F.struct(*((a[name] + b[name]).alias(name) for name in COUNTS)))


def filter_interactions(docs: DataFrame, labels: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What each filter removes at each step of every order: one row per part, order and step.

    ``docs`` has the columns doc_id, text and source, ``labels`` has doc_id,
    quality and toxic. A part is a source; a null source is the part ``''``. The
    counts are documents of the part: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail its filter, but went before), ``unique_fails`` (fail no
    other filter), ``good_lost`` and ``toxic_lost`` (removed here and labelled
    so), and ``shapley``, what the filter removes over all orders together.

    A null text is an empty one. A document without labels is neither good nor
    toxic, and one with several is what any of them says. Null ids have no
    labels and come after all others; of rows that repeat the smallest id and the text,
    one counts as the first. An empty table has no parts.
    """
    orders = ["".join(order) for order in permutations(filters)]
    cells = failure_cells(docs, labels).where("n > 0").withColumn("counts", _folded(F.lit(orders), len(filters)))
    summed = cells.groupBy("part").agg(F.collect_list("counts").alias("cells")).select(
        "part", F.aggregate(F.slice("cells", 2, 1 << len(filters)), F.element_at("cells", 1), _added).alias("counts"))
    place = F.col("pos")
    rows = (summed.select("part", F.posexplode("counts")).select(
        "part", F.element_at(F.lit(orders), (place / len(filters)).cast("int") + 1).alias("filter_order"),
        (place % len(filters) + 1).alias("step"), "col.*"))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    return rows.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))


FILTER_INTERACTIONS_SQL = r"""
WITH filters AS (SELECT * FROM (VALUES ('A'), ('B'), ('C'), ('D'), ('E')) AS f(x)),
orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM filters a, filters b, filters c, filters d, filters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           list_filter(string_split_regex(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
    FROM documents),
failures AS (
    SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS bad,
           CASE WHEN len(words) < 50 THEN 'A' ELSE '' END
           || CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' ELSE '' END
           || CASE WHEN 100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * len(text) THEN 'C' ELSE '' END
           || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
           || CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' ELSE '' END AS failed
    FROM texts LEFT JOIN labels USING (doc_id)),
steps AS (
    SELECT part, good, bad, failed, filter_order, k AS step, filter_order[k] AS letter,
           contains(failed, filter_order[k]) AS fails,
           failed = '' OR translate(filter_order[:k - 1], failed, '') = filter_order[:k - 1] AS alive
    FROM failures, orders, range(1, 6) AS r(k)),
counts AS (
    SELECT part, filter_order, step::INT AS step, letter,
           count(*) FILTER (alive AND NOT fails) AS kept, count(*) FILTER (alive AND fails) AS removed,
           count(*) FILTER (NOT alive AND fails) AS redundant, count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (alive AND fails AND good) AS good_lost, count(*) FILTER (alive AND fails AND bad) AS toxic_lost
    FROM steps GROUP BY ALL)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley
FROM counts
"""
