"""How quality filters interact: what each one removes in every order of applying them.

Each document fails some of the filters. Documents that fail the same ones are alike, so
they are counted first; there are at most 2 ** filters such cells for each part of the
corpus. Each cell then folds across an array of all orders, step by step, and what it adds
to every step is summed element by element within its part. Nothing is filtered again for
another order.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLANK = r"[ \t\n\x0B\f\r]+"
#: What is summed for every order and step; `mine` is the filter's own removals there.
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> dict[str, Column]:
    """Usual quality filters on one text, as conditions to fail them: A too few words, B too
    few distinct words, C too many capitals, D symbols that prose doesn't have. A word is a
    run of characters other than ASCII white space."""
    words = F.filter(F.split(text, _BLANK), lambda w: w != "")
    length = F.length(text)
    capitals = length - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * length,
        "D": text.rlike("[#$%&*|]"),
    }


def failure_cells(docs: DataFrame, labels: DataFrame, failures: dict[str, Column], copies: str, key: str, text: str, part: str) -> DataFrame:
    """Documents counted by `part` and `mask`, in which bit i says that they fail filter i:
    `n`, `good` and `toxic`. The last bit stands for `copies`.

    Whether a text repeats that of a smaller key needs no join back to the documents: of
    equal texts, those with the smallest key pass and the others fail.
    """
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())]
    content = F.coalesce(text, F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"), F.coalesce(part, F.lit("")).alias("part"), sum(bits, F.lit(0)).alias("mask"),
        F.xxhash64(content).alias("one"), F.xxhash64(F.lit(copies), content).alias("two"),
    )
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("n"))
    marks = labels.groupBy(F.col("doc_id").alias("label_key")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    rows = rows.join(marks, F.col("key") == F.col("label_key"), "left").fillna(False, ["good", "toxic"])
    alike = ["part", "mask", "good", "toxic"]
    # Without a key a row is neither a copy of another nor the first of its kind.
    first = F.min(F.when(F.col("key").isNotNull(), F.struct("key", "n"))).alias("first")
    nameless = F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(0)).alias("nameless")
    kinds = rows.groupBy("one", "two", *alike).agg(F.sum("n").alias("n"), first, nameless)
    texts = kinds.groupBy("one", "two").agg(F.min("first.key").alias("least"), F.collect_list(F.struct(*alike, "n", "first", "nameless")).alias("kinds"))
    kinds = texts.select("least", F.inline("kinds"))
    passing = F.col("nameless") + F.when(F.col("first.key") == F.col("least"), F.col("first.n")).otherwise(0)
    copied = F.col("mask") + (1 << len(failures))
    both = F.array(F.struct(F.col("mask"), passing.alias("n")), F.struct(copied.alias("mask"), (F.col("n") - passing).alias("n")))
    cells = kinds.select("part", "good", "toxic", F.inline(both)).where("n > 0")
    return cells.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), *(F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic"))
    )


def _folded(orders: Column, names: str) -> Column:
    """One cell's share in every order and step, as a flat array of structs."""

    def step(state: Column, letter: Column) -> Column:
        bit = F.pow(F.lit(2), F.instr(F.lit(names), letter) - 1).cast("int")
        fails = F.col("mask").bitwiseAND(bit) != 0
        here = fails & ~state["gone"]

        def times(condition: Column, amount: str = "n") -> Column:
            return F.when(condition, F.col(amount)).otherwise(F.lit(0).cast("long"))

        counts = (times(~(fails | state["gone"])), times(here), times(fails & state["gone"]), times(F.col("mask") == bit), times(here, "good"), times(here, "toxic"))
        added = F.struct(*(c.alias(name) for c, name in zip(counts, _COUNTS)))
        return F.struct((fails | state["gone"]).alias("gone"), F.concat(state["steps"], F.array(added)).alias("steps"))

    nothing = F.array().cast("array<struct<" + ",".join(f"{c}:bigint" for c in _COUNTS) + ">>")
    start = F.struct(F.lit(False).alias("gone"), nothing.alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(F.split(order, ""), start, step, lambda state: state["steps"])))


def audit_filters(
    docs: DataFrame, labels: DataFrame, failures: dict[str, Column] | None = None, copies: str = "E",
    key: str = "doc_id", text: str = "text", part: str = "lang",
) -> DataFrame:
    """Counts of documents for every part, order of the filters and step.

    `failures` names each filter by one letter and says when a document fails it; by
    default these are `text_failures`. The filter `copies` fails documents whose text is
    that of a smaller key anywhere in the table. Returns `part`, `filter_order`, `step` from
    1, and within the part `kept` after the step, `removed` by it, `redundant` (failing its
    filter but removed before), `unique_fails` (failing its filter alone), `good_lost` and
    `toxic_lost` (removed here though of good quality, or toxic, by `labels`), and
    `shapley`: what the step's filter removes, summed over all orders.

    A null text counts as empty, a null part as an empty string. Repeated rows count each;
    rows that share the smallest key of a text all pass as its first. Rows without a key are
    never copies and have no label. Repeated labels of a document count as one that is good,
    or toxic, if any is. An empty table gives no rows.
    """
    failures = failures or text_failures(F.coalesce(text, F.lit("")))
    names = "".join(failures) + copies
    orders = F.split(F.lit(",".join(map("".join, permutations(names)))), ",")
    cells = failure_cells(docs, labels, failures, copies, key, text, part)
    shares = cells.select("part", _folded(orders, names).alias("steps")).groupBy("part").agg(F.collect_list("steps").alias("cells"))

    def add(total: Column, cell: Column) -> Column:
        return F.zip_with(total, cell, lambda a, b: F.struct(*((a[c] + b[c]).alias(c) for c in _COUNTS)))

    rest = F.slice("cells", F.lit(2), F.size("cells"))
    merged = shares.select("part", F.aggregate(rest, F.col("cells")[0], add).alias("steps"))
    steps = merged.select("part", F.posexplode("steps").alias("at", "counts"))
    order = F.get(orders, F.floor(F.col("at") / len(names)).cast("int"))
    steps = steps.select("part", order.alias("filter_order"), (F.col("at") % len(names) + 1).alias("step"), "counts.*")
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))
