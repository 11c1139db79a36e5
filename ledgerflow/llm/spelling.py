"""Grouping the spellings of a word, over an index of variable-length grams.

Two words are near if one code point was inserted, deleted or replaced. Such an
edit can't reach both the beginning and the end of a word, so near words share
one of them. How long that shared gram must be is decided by a dictionary built
from the words themselves: a beginning (or ending) is extended while many words
have it, and used once few do. Every list of the index is therefore short,
however many words there are.

For each word, the lengths of its two grams bound what an edit can affect. An
edit outside one of them leaves that gram, and its list is enough. Only where an
edit may affect both are the parts before and behind it looked up together.
Words that meet in a list are verified by their edit distance.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import cut

#: A beginning or ending that more words have is extended by a letter.
COMMON = 20
#: A spelling belongs to a near one that is at least so many times as frequent.
TIMES = 5
LETTERS = "a-zÀ-ÿ"


def word_counts(docs: DataFrame, shortest: int = 6, fewest: int = 5) -> DataFrame:
    """The words of all texts and how often they occur: word, n.

    Words are runs of Latin letters, ``\\u00c0`` to ``\\u00ff`` included; only A to Z are
    lower-cased. Shorter and rarer words are left out. Null texts have none.
    """
    text = F.translate("text", ascii_uppercase, ascii_lowercase)
    found = docs.select(F.explode(F.split(text, f"[^{LETTERS}]+")).alias("word")).where(F.length("word") >= max(shortest, 1))
    return found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest)


def _gram_length(words: DataFrame, text: Column, name: str, common: int) -> DataFrame:
    """For each word, the length of the shortest beginning of ``text`` that at
    most ``common`` words have; one more than its letters if there is none."""
    starts = words.select("word", F.explode(F.transform(F.sequence(F.lit(1), F.length("word")), lambda k: F.left(text, k))).alias("gram"))
    shared = starts.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > common).select("gram")
    return starts.join(shared, "gram").groupBy("word").agg((F.max(F.length("gram")) + 1).alias(name))


def near_words(words: DataFrame, common: int = COMMON) -> DataFrame:
    """All pairs of words that differ by one edit, in both orders.

    ``words`` has distinct, non-null ``word`` and ``n``; the result has word,
    other and other_n.
    """
    spread = (
        words.join(_gram_length(words, F.col("word"), "head", common), "word", "left")
        .join(_gram_length(words, F.reverse("word"), "tail", common), "word", "left")
        .select("word", "n", F.length("word").alias("size"), F.coalesce("head", F.lit(1)).alias("head"), F.coalesce("tail", F.lit(1)).alias("tail"))
    )

    def around(edited: int) -> Column:
        """What stands before and behind each place where an edit affects both
        grams: a letter that was ``edited`` (1), or a gap where one is missing (0)."""
        places = F.filter(
            F.sequence(F.lit(0), F.col("size")),
            lambda i: (i < F.col("head")) & (F.col("size") - i - edited < F.col("tail")) & (i + edited <= F.col("size")),
        )
        return F.transform(places, lambda i: F.concat(F.left("word", i), F.lit("\0"), F.right("word", F.col("size") - i - edited)))

    grams = F.array(
        F.when(F.col("head") <= F.col("size"), F.concat(F.left("word", F.col("head")), F.lit("\0\0"))),
        F.when(F.col("tail") <= F.col("size"), F.concat(F.lit("\0\0"), F.right("word", F.col("tail")))),
    )
    lists = cut(spread.select("word", "n", "size", F.explode(F.array_distinct(F.concat(grams, around(1), around(0)))).alias("gram")).where("gram is not null"))
    one, other = lists.alias("one"), lists.alias("other")
    pairs = (
        one.join(other, "gram")
        .where("one.word < other.word and abs(one.size - other.size) <= 1")
        .where(F.levenshtein("one.word", "other.word", 1) == 1)
        .select(F.struct("one.word", "one.n").alias("a"), F.struct("other.word", "other.n").alias("b")).distinct()
    )
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"))
    return both.select("pair.a.word", F.col("pair.b.word").alias("other"), F.col("pair.b.n").alias("other_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow (word, form) from form to form to the last: word, root. Each turn
    doubles the steps taken; forms get more frequent, so chains are short."""
    links = cut(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = cut(links.select("word", "root").join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if links.where("next is not null").isEmpty():
            return links.select("word", "root")


def spelling_groups(words: DataFrame, times: int = TIMES, common: int = COMMON) -> DataFrame:
    """Assign rare spellings to the frequent word they are near.

    ``words`` has a row for each distinct ``word`` and its count ``n``. Returns
    word, form (the most frequent near word, the first in code-point order
    among equals, if it is at least ``times`` as frequent; else null), root
    (the last form reached from form to form, or the word itself), n, n_near
    and form_n. Rows without a word or count are left out; other columns don't
    matter. Repeated words are added up. An empty table gives an empty one.
    """
    words = cut(words.where("word is not null and n is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n")))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    near = near_words(words, common).groupBy("word").agg(F.count("*").alias("n_near"), best)
    follows = -F.col("best.less") >= times * F.col("n")
    formed = cut(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(follows, F.col("best.other")).alias("form"), F.when(follows, -F.col("best.less")).alias("form_n"),
        )
    )
    return formed.join(_roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
