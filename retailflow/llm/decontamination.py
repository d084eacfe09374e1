"""Benchmark decontamination by question templates.

Numbers, units and names are replaced by typed placeholders, so a question asked
again with other values keeps its template.  Signs between numbers are words: a sum
keeps its template too, and one with other signs has another.  Windows of template words are
hash-joined with those of the benchmark; a match counts when the placeholders'
values are replaced consistently.  Everything is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.common import stored

WINDOW = 5
MIN_SHARE = 0.5
COPIED_WINDOWS = 46  # consecutive verbatim windows, 50 words, that tell a copy from an item of any length
MAX_SLOTS = 3  # placeholders in a window; more leave too few words to tell templates apart
PLAIN_STARTS, NAMED_STARTS = "3", "4"  # the marks before these are placeholders: sentences start with a word, or a name
BROADCAST_WINDOWS = 500_000  # about 100 bytes each
UNITS = ("km|cm|mm|m|kg|g|mg|lb|lbs|oz|l|ml|s|ms|h|min|mph|km/h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|"
         "miles?|feet|foot|inch|inches|yards?|meters?|metres?|litres?|liters?|grams?|dollars?|euros?|cents?|percent")
SIGNS = {"plus": r"\+", "minus": "[-−]", "times": "[*×]", "over": "[/÷]", "equals": "="}
BEFORE_SIGN, AFTER_SIGN = r"(?<=[0-9)]) ?", " ?(?=[(0-9])"
NUMBER = rf"([0-9](?<![\p{{L}}\p{{N}}][0-9])[0-9]*(?:[.,][0-9]+)*)(?:[ ]?({UNITS})(?![\p{{L}}\p{{N}}]))?"


def spelled_signs(text: Column) -> Column:
    """The text with the signs between its numbers as words."""
    spelled = text
    for word, sign in SIGNS.items():
        spelled = F.regexp_replace(spelled, BEFORE_SIGN + sign + AFTER_SIGN, f" {word} ")
    return F.when(text.rlike(f"{BEFORE_SIGN}(?:{'|'.join(SIGNS.values())}){AFTER_SIGN}"), spelled).otherwise(text)


def marked_words(text: Column) -> Column:
    """Lower-cased words of a text; numbers start with ``0``, units with ``1`` and names with ``2``.

    A name is a capitalised word inside a sentence.  Other capitalised words start with ``3``:
    at the start of a sentence, a name looks like any word.  Null texts have no words.
    """
    # Each pattern starts with the character that is cheapest to rule out; few texts have digits.
    numbers = F.regexp_replace(F.regexp_replace(spelled_signs(text), NUMBER, "0$1 1$2 "), r"([0-9])[.,](?=[0-9])", "$1")
    marked = F.when(text.rlike("[0-9]"), numbers).otherwise(text)
    marked = F.regexp_replace(marked, r" (?=\p{Lu}\p{Ll})(?<=[\p{Ll}\p{N},;] )", " 2")
    marked = F.regexp_replace(marked, r"(\p{Lu})(?=\p{Ll})(?<![\p{L}\p{N}].)", "3$1")
    words = F.split(F.lower(marked), r"[^\p{L}\p{N}]+")
    return F.filter(F.coalesce(words, F.array().cast("array<string>")), lambda w: ~w.isin("", "1"))


def plain(word: Column) -> Column:
    """The word without its mark."""
    return F.when(word < "4", F.substring(word, 2, 1 << 30)).otherwise(word)


def plain_codes(words: Column) -> Column:
    """A hash of every word, whatever its mark: the same for a text in capitals or in lower case."""
    return F.transform(words, lambda w: F.xxhash64(plain(w)))


def template_codes(words: Column, end: str) -> Column:
    """Words with a mark before ``end`` as their mark, the others as a hash; all names have one mark."""
    return F.transform(words, lambda w: F.when(w < end, F.least(F.substring(w, 1, 1).cast("long"), F.lit(2)))
                       .otherwise(F.xxhash64(plain(w))))


def window(items: str, at: Column, width: int = WINDOW) -> list[Column]:
    """The items of one window, by index: slicing would copy the whole array for each window."""
    return [F.get(F.col(items), at + k) for k in range(width)]


def window_hash(codes: str, at: Column) -> Column:
    return F.xxhash64(*window(codes, at))


def windows(rows: DataFrame, *kept: str) -> DataFrame:
    """The hashes of each window's plain words and of its templates, and its place ``at``.

    ``rows`` has ``kept`` and ``text``.  The text's words and the codes that were hashed stay.
    """
    cut = rows.select(*kept, marked_words(F.col("text")).alias("words"))
    forms = F.array_distinct(F.array(plain_codes(F.col("words")), template_codes(F.col("words"), PLAIN_STARTS),
                                     template_codes(F.col("words"), NAMED_STARTS)))
    cut = cut.select(*kept, "words", F.explode(forms).alias("codes"))
    # The hash is made after the explosion, where Spark compiles it; inside a lambda it would be interpreted.
    cut = cut.select(*kept, "words", "codes", F.posexplode("codes").alias("at", "code"))
    return cut.where(F.col("at") <= F.size("codes") - WINDOW).withColumn("hash", window_hash("codes", F.col("at")))


def placeholder_pairs(asked: str, found: str, end: str) -> Column:
    """The item's value and the document's value of every word with a mark before ``end``."""
    pairs = F.filter(F.arrays_zip(asked, found), lambda p: p[asked] < F.col(end))
    return F.transform(pairs, lambda p: F.struct(
        F.least(F.substring(p[asked], 1, 1), F.lit("2")).alias("mark"), plain(p[asked]).alias("asked"), plain(p[found]).alias("found")))


def consistent(pairs: Column) -> Column:
    """Whether each asked value stands for one found value, and each found name for one asked name.

    Two numbers of a question may get the same new value: small numbers often coincide.
    """
    def one_each(pairs: Column, side: str) -> Column:
        values = F.transform(pairs, lambda p: F.struct(p["mark"], p[side]))
        return F.size(F.array_distinct(values)) == F.size(F.array_distinct(pairs))

    return one_each(pairs, "asked") & one_each(F.filter(pairs, lambda p: p["mark"] == "2"), "found")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """The windows of all items under each ``hash`` that a document's window may have.

    ``exact`` is the hash of a window's plain words.  ``template`` is null where a window has too
    many placeholders: only its exact words are looked for.  It takes the first words of sentences
    as words; a window has another hash where they are names.  ``needed`` is the share of the
    templates that a document must hold: all, where an item is mostly numbers and signs.
    """
    words = marked_words(F.col("text")).alias("words")
    items = benchmark.select("item_id", words)
    items = items.select("*", plain_codes(F.col("words")).alias("plain"),
                         template_codes(F.col("words"), PLAIN_STARTS).alias("marked"),
                         template_codes(F.col("words"), NAMED_STARTS).alias("named"))
    items = items.select("*", F.posexplode("words").alias("place", "word")).where(F.col("place") <= F.size("words") - WINDOW)

    def template(codes: str) -> Column:
        slots = F.size(F.filter(F.array(*window(codes, F.col("place"))), lambda c: c.between(0, 2)))
        return F.when(slots <= MAX_SLOTS, window_hash(codes, F.col("place")))

    values = F.filter("words", lambda w: (w < "2") | w.isin(*SIGNS))
    needed = F.when(2 * F.size(values) > F.size("words"), 1.0).otherwise(MIN_SHARE)
    items = items.select("item_id", "place", F.size("words").alias("n_words"), needed.alias("needed"),
                         F.array(*window("words", F.col("place"))).alias("asked"),
                         window_hash("plain", F.col("place")).alias("exact"),
                         template("marked").alias("template"), template("named").alias("named"))
    sizes = items.groupBy("item_id").agg(
        F.size(F.collect_set("exact")).alias("n_exact"), F.size(F.collect_set("template")).alias("n_templates"),
        F.count("template").alias("n_places"))
    hashes = F.array_distinct(F.array_compact(F.array("exact", "template", "named")))
    return items.join(sizes, "item_id").select("*", F.explode(hashes).alias("hash")).drop("named")


def holds_long_copy(matches: Column) -> Column:
    """Whether the verbatim matches of one shift have enough consecutive places."""
    places = F.array_sort(F.array_distinct(F.transform(F.filter(matches, lambda m: m["verbatim"]), lambda m: m["place"])))
    last = COPIED_WINDOWS - 1
    ends = F.slice(places, COPIED_WINDOWS, F.greatest(F.size(places) - last, F.lit(0)))
    return F.exists(F.arrays_zip(places.alias("start"), ends.alias("end")),
                    lambda p: F.coalesce(p["end"] - p["start"] == last, F.lit(False)))


def occurrences(matches: DataFrame) -> DataFrame:
    """The matches of a document and an item, grouped into the places where the item may stand.

    A place is given by how far a match is shifted against the item.  Words put in or left
    out change the shift, so the groups are: one shift; shifts that differ by less than the
    item's length, in overlapping bands; and the whole document.  Where a group holds several
    matches of one item window, the one counts whose shift has most matches.  Matches that take
    the starts of sentences as names (``marks``) are grouped apart from those that do not need to.
    """
    pair = ["doc_id", "item_id", "marks"]
    sizes = [F.max(name).alias(name) for name in ("n_exact", "n_templates", "n_places", "needed")]
    kept = [*sizes, F.max("copied").alias("copied")]
    shifts = matches.groupBy(*pair, "shift").agg(
        F.max("n_words").alias("n_words"), *sizes,
        F.collect_set(F.struct("place", "exact", "template", "verbatim", "slots")).alias("matches"))
    shifts = shifts.withColumn("copied", holds_long_copy(F.col("matches")))
    band = F.floor(F.col("shift") / F.greatest(F.floor(F.col("n_words") / 2), F.lit(1)))
    groups = [(0, F.col("shift")), (1, band), (1, band - 1), (2, F.lit(0))]
    groups = F.array(*[F.struct(F.lit(kind).alias("kind"), at.cast("long").alias("at")) for kind, at in groups])
    shifts = shifts.select(*pair, "shift", "n_exact", "n_templates", "n_places", "needed", "copied", "matches", F.explode(groups).alias("group"))
    return (shifts.select("*", F.size("matches").alias("support"), F.explode("matches").alias("match"))
            .groupBy(*pair, "group", "match.place").agg(
                *kept,
                F.max(F.when(F.col("match.verbatim"), F.col("match.exact"))).alias("verbatim"),
                F.max_by("match", F.struct("support", "shift")).alias("match"),
                F.max_by(F.col("shift") + F.col("match.place"), F.struct("support", "shift")).alias("at"))
            .groupBy(*pair, "group").agg(
                *kept,
                F.size(F.collect_set("match.template")).alias("n_found"),
                F.size(F.collect_set(F.when(F.col("match.template").isNotNull(), F.col("at")))).alias("n_held"),
                F.size(F.collect_set("verbatim")).alias("n_verbatim"),
                F.flatten(F.collect_set("match.slots")).alias("slots")))  # an item's windows bound these sets


def find_short_items(docs: DataFrame, items: DataFrame, widths: list[int]) -> DataFrame:
    """Documents that hold all words of an item in a row; ``items`` has ``item_id`` and ``plain``, of these sizes."""
    def hashes(at: Column, fits) -> Column:
        return F.array_compact(F.array(*[
            F.when(fits(at + width), F.xxhash64(F.lit(width), *window("plain", at, width))) for width in widths]))

    asked = items.select("item_id", F.explode(hashes(F.lit(0), lambda end: end == F.size("plain"))).alias("hash"))
    found = docs.select("doc_id", plain_codes(marked_words(F.col("text"))).alias("plain"))
    found = found.select("doc_id", "plain", F.posexplode("plain").alias("at", "code"))
    found = found.select("doc_id", F.explode(hashes(F.col("at"), lambda end: end <= F.size("plain"))).alias("hash"))
    return found.join(asked.distinct(), "hash").select("doc_id", "item_id").distinct()


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold at least half of a benchmark item's windows, or 50 words of it in a row.

    The windows must be verbatim, in capitals or not, or have the item's templates, where the
    placeholders' values are replaced consistently in one place where the item stands; of an
    item that is mostly numbers and signs, all templates must be there.  Returns
    ``doc_id``, ``item_id``, ``share`` of the item's distinct windows that were found, and
    ``verbatim_share``.  Items of fewer than five words must be held word by word; an item of
    one common word is thus found in every document with that word.  Rows with an equal
    ``doc_id`` or ``item_id`` count as one; rows without an id are left out.
    """
    docs, benchmark = docs.where("doc_id is not null"), benchmark.where("item_id is not null")
    items = stored(benchmark_windows(benchmark), "benchmark-windows")
    small = items.count() <= BROADCAST_WINDOWS  # a larger benchmark is joined by a shuffle

    found, held = windows(docs, "doc_id"), F.array(*window("words", F.col("at"))).alias("found")
    if small:  # the few windows that match take their words after the join
        found = found.join(F.broadcast(items), "hash").withColumn("found", held)
    else:  # only a window's own words go through the exchange
        found = found.select("doc_id", "hash", "at", held).join(items, "hash")
    found = found.select("doc_id", *items.drop("hash").columns, (F.col("at") - F.col("place")).alias("shift"), "found")
    verbatim = F.transform("asked", plain) == F.transform("found", plain)
    same = verbatim | (template_codes(F.col("asked"), PLAIN_STARTS) == template_codes(F.col("found"), PLAIN_STARTS))
    marks = F.when(same, F.array(F.lit(PLAIN_STARTS), F.lit(NAMED_STARTS))).otherwise(F.array(F.lit(NAMED_STARTS)))
    matches = found.select("*", verbatim.alias("verbatim"), F.explode(marks).alias("marks"))
    matches = matches.withColumn("slots", F.when(F.col("template").isNotNull(), placeholder_pairs("asked", "found", "marks")))
    # Dealt once by document and item; the groupings that follow need no other exchange.
    groups = occurrences(matches.drop("asked", "found").repartition("doc_id", "item_id"))
    share, verbatim_share = (F.when(size > 0, n / size).otherwise(0) for n, size in (
        (F.col("n_found"), F.col("n_templates")), (F.col("n_verbatim"), F.col("n_exact"))))
    # An item that repeats a template must be held in as many places, not in one that matches them all.
    asked_again = (share >= F.col("needed")) & (F.col("n_held") >= F.col("needed") * F.col("n_places"))
    leaks = F.col("copied") | (verbatim_share >= MIN_SHARE) | (asked_again & consistent(F.col("slots")))
    leaked = (groups.groupBy("doc_id", "item_id")
              .agg(F.max(F.greatest(share, verbatim_share)).alias("share"), F.max(verbatim_share).alias("verbatim_share"),
                   F.max(leaks).alias("leaks"))
              .where("leaks").drop("leaks"))

    short = benchmark.select("item_id", plain_codes(marked_words(F.col("text"))).alias("plain"))
    short = short.where(F.size("plain").between(1, WINDOW - 1))
    widths = sorted(r["width"] for r in short.select(F.size("plain").alias("width")).distinct().collect())
    if not widths:
        return leaked
    whole = find_short_items(docs, short, widths).select("*", F.lit(1.0).alias("share"), F.lit(1.0).alias("verbatim_share"))
    return leaked.unionByName(whole).groupBy("doc_id", "item_id").agg(
        F.max("share").alias("share"), F.max("verbatim_share").alias("verbatim_share"))
