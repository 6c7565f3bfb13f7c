"""Benchmark contamination detection that tolerates changed numbers, names and units.

Benchmark items and documents are converted to templates, where those three token types become typed
placeholders, and sliding windows over the templates are hash-joined. The join only yields candidate
offsets. The full item is then aligned with the document at each offset to find the value that fills
each placeholder. A re-parameterised question maps old values to new ones one-to-one; a text that
only shares the item's structure does not.

Uses built-in Spark functions only.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    greatest,
    initcap,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from mastbook.llm.documents import join_results, stored, text_digest, text_or_empty
from mastbook.storage.scratch import drop_staged_tables

# Scripts without spaces between words. Ranges are cheaper to test than script properties.
UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF"  # Thai, Lao, Myanmar, Khmer
    r"\u1950-\u1AAF\u1B00-\u1B7F\uA980-\uA9FF\uAA60-\uAADF"  # Tai scripts, Balinese, Javanese
    r"\u3000-\u312F\u31A0-\u31FF\uFF66-\uFF9F"  # Kana, Bopomofo, repetition marks
    r"\u3400-\uA4CF\uF900-\uFAFF\x{20000}-\x{3FFFF}"  # Han, Yi
)
# A token is a number with separators, a word, one unspaced-script letter, or a % or currency sign.
TOKEN_PATTERN = (
    r"\p{N}++(?:[.,]\p{N}++)*+"
    rf"|[a-z[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]]]++"  # a-z is a fast path for most letters.
    r"|\p{L}\p{M}*+|[%\p{Sc}]"
)
NUMBER, NAME, UNIT = 1, 2, 3
# Only the 8-byte window keys are broadcast.
MAX_BROADCAST_WINDOWS = 5_000_000

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()
# Units of length, mass, volume, time, money and proportion.
UNITS = """
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre
    kilometres inch inches foot feet ft yard yards mile miles mph
    mg g kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    $ € £ ¥ cent cents dollar dollars euro euros yen rupee rupees
    % percent degree degrees
""".split()
# Common sentence openers, which are not treated as names when capitalised.
SENTENCE_STARTERS = """
    a an the this that these those each every all some there he she it they we you his her their
    how what when where which who why if then and but or after before at by for from in of on to
    with is are was were do does did can find calculate compute solve let suppose given
""".split()


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for deciding that a benchmark item has leaked into a document.

    An item has leaked if at least ``copied_words`` of its words fall in exactly matching windows,
    or if at least a ``coverage`` fraction falls in matching template windows whose placeholders
    meet the ``consistency`` threshold. Placeholders alone would match any numeric table, so those
    windows must together contain at least half a window of literal words. An item shorter than
    ``window`` is a single window, and items under ``shortest_item`` words are ignored. In scripts
    without spaces, each character counts as a word.
    """

    window: int = 8
    shortest_item: int = 5
    copied_words: int = 13
    coverage: float = 0.6
    consistency: float = 0.8


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Add a ``contaminated`` flag, the leaked item count ``n_items``, and the best-matching item.

    ``item_id``, ``coverage`` and ``reparameterised`` describe the item with the highest coverage;
    ties go to the lowest id. ``benchmark`` must have ``item_id`` and ``text``. Matching scans the
    full text and ignores case, punctuation and whitespace. Null and empty texts on either side
    never match, duplicate items count once, and an empty benchmark flags nothing. Each input row is
    returned once with its other columns; existing columns with the output names are replaced.
    """
    defaults = {
        "contaminated": False,
        "n_items": 0,
        "coverage": 0.0,
        "reparameterised": False,
    }
    return join_results(
        docs, _find_contaminated_texts(docs, benchmark, rules), digest=text_digest()
    ).withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop rows that contain a leaked benchmark item, leaving the rest unchanged."""
    keyed_docs = docs.select(
        struct("*").alias("document"), text_digest().alias("digest")
    )
    return keyed_docs.join(
        _find_contaminated_texts(docs, benchmark, rules), "digest", "left_anti"
    ).select("document.*")


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return one row per contaminated text, keyed by ``digest``."""
    texts = docs.select(text_digest().alias("digest"), text_or_empty().alias("text"))
    items = benchmark.select(
        "item_id",
        xxhash64(text_or_empty()).alias("item_text"),
        text_or_empty().alias("text"),
    ).distinct()
    seed_matches = _find_seed_matches(texts, items, rules)
    sort_key = struct((-col("coverage")).alias("rank"), "item_id", "reparameterised")
    contaminated_texts = stored(
        _find_leaked_items(
            _align_excerpts(_extract_excerpts(texts, seed_matches), items, rules), rules
        )
        .groupBy("digest")
        .agg(
            lit(True).alias("contaminated"),
            count("*").alias("n_items"),
            F.min(sort_key)["item_id"].alias("item_id"),
            F.max("coverage").alias("coverage"),
            F.min(sort_key)["reparameterised"].alias("reparameterised"),
        )
    )
    drop_staged_tables(seed_matches)
    return contaminated_texts


def _find_seed_matches(
    texts: DataFrame, items: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return a staged table of the offsets (``shift``) at which a text and an item share a window."""
    item_windows = stored(_build_item_windows(items, rules))
    counts_by_length = dict(
        item_windows.groupBy(_window_length(rules)).count().collect()
    )
    item_keys = _broadcast_if_small(
        item_windows.select("key").distinct(), sum(counts_by_length.values())
    )

    window_lengths = explode(lit(sorted(counts_by_length) or [rules.window]))
    text_windows = _explode_windows(
        _build_templates(texts).withColumn("length", window_lengths), rules.window
    )
    window_matches = text_windows.join(item_keys, "key", "left_semi").join(
        item_windows, "key"
    )
    shift = (col("place") - col("item_place")).alias("shift")
    seed_matches = stored(
        window_matches.select("digest", "item_text", "item_size", shift).distinct()
    )
    drop_staged_tables(item_windows)
    return seed_matches


def _broadcast_if_small(keys: DataFrame, n_keys: int) -> DataFrame:
    return broadcast(keys) if n_keys <= MAX_BROADCAST_WINDOWS else keys


def _build_templates(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its hashed tokens (``words``) and a ``template`` with placeholders."""

    def get_placeholder_type(token: Column, lowercased: Column) -> Column:
        is_name = (
            (token != lowercased)
            & ~lowercased.isin(SENTENCE_STARTERS)
            & token.rlike(r"^\p{Lu}\p{Ll}")
        )
        return (
            when(lowercased.between("0", ":") | lowercased.isin(NUMBER_WORDS), NUMBER)
            .when(lowercased.isin(UNITS), UNIT)
            .when(is_name, NAME)
        )

    return (
        df.withColumn("tokens", regexp_extract_all("text", lit(TOKEN_PATTERN), 0))
        .withColumn("lowered", transform("tokens", lambda token: lower(token)))
        .withColumn("words", transform("lowered", lambda word: xxhash64(word)))
        .withColumn("types", zip_with("tokens", "lowered", get_placeholder_type))
        .withColumn(
            "template",
            zip_with(
                "types", "words", lambda placeholder, word: coalesce(placeholder, word)
            ),
        )
        .drop("text", "tokens", "lowered", "types")
    )


def _is_placeholder(symbol: Column) -> Column:
    return symbol.between(NUMBER, UNIT)


def _window_length(rules: ContaminationRules) -> Column:
    return least("item_size", lit(rules.window))


def _explode_windows(templates: DataFrame, max_length: int) -> DataFrame:
    """Return one row per window of ``length`` words, with its position (``place``) and join ``key``.

    A placeholder-only window would match throughout any numeric table or list of names, so its key
    is hashed from the actual words instead.
    """
    position, length = col("place"), col("length")

    def get_window_symbols(array_col: str) -> list[Column]:
        return [
            when(length > offset, get(array_col, position + offset))
            for offset in range(max_length)
        ]

    placeholder_flags = [
        when(_is_placeholder(symbol), 1).otherwise(0)
        for symbol in get_window_symbols("template")
    ]
    template_key = when(
        sum(placeholder_flags) < length, xxhash64(*get_window_symbols("template"))
    )
    last_start = size("words") - length
    windows = templates.withColumn(
        "place", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    keyed_windows = windows.withColumn(
        "key", template_key.otherwise(xxhash64(*get_window_symbols("words")))
    )
    return keyed_windows.drop("words", "template", "length")


def _build_item_windows(items: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Build item windows in original, lower and title case, since name detection is case-sensitive."""
    case_variants = explode(array("text", lower("text"), initcap("text")))
    templates = (
        _build_templates(items.select("item_text", case_variants.alias("text")))
        .withColumn("item_size", size("words"))
        .where(col("item_size") >= rules.shortest_item)
        .withColumn("length", _window_length(rules))
    )
    return (
        _explode_windows(templates, rules.window)
        .withColumnRenamed("place", "item_place")
        .distinct()
    )


def _extract_excerpts(texts: DataFrame, seed_matches: DataFrame) -> DataFrame:
    """Join each seed match to its text's ``words`` and ``template``, sliced to the item's span."""
    keys = seed_matches.select(xxhash64("digest").alias("key")).distinct()
    keyed_texts = texts.withColumn("key", xxhash64("digest"))
    candidate_keys = _broadcast_if_small(keys, keys.count())
    candidate_texts = (
        keyed_texts.join(candidate_keys, "key", "left_semi").drop("key").distinct()
    )
    start = greatest("shift", lit(0))
    length = col("shift") + col("item_size") - start
    excerpt_cols = {
        name: F.slice(name, start + 1, length) for name in ("words", "template")
    }
    return (
        _build_templates(candidate_texts)
        .join(seed_matches, "digest")
        .withColumns(excerpt_cols)
    )


def _positions_in_runs(mask: Column, length: Column) -> Column:
    """Return the positions that fall in a run of at least ``length`` true values."""

    def get_window_positions(_: Column, start: Column) -> Column:
        is_full_match = (start + length <= size(mask)) & array_min(
            F.slice(mask, start + 1, length)
        )
        return when(is_full_match, sequence(start, start + length - 1))

    return array_distinct(flatten(array_compact(transform(mask, get_window_positions))))


def _align_excerpts(
    excerpts: DataFrame, items: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Align each excerpt with its full item to find exact (``copied``) and template (``matched``) hits.

    ``fixed`` holds the matched positions that are not placeholders. ``consistency`` is 1 when the
    old and new values of the matched placeholders map one-to-one.
    """

    def get_aligned_value(array_col: str, position: Column) -> Column:
        return get(array_col, position + least("shift", lit(0)))

    def is_word_match(word: Column, position: Column) -> Column:
        return word.eqNullSafe(get_aligned_value("words", position))

    def is_template_match(symbol: Column, position: Column) -> Column:
        return symbol.eqNullSafe(get_aligned_value("template", position)) | get(
            "equal", position
        )

    def get_substitution(position: Column) -> Column:
        return struct(
            get("item_words", position).alias("old"),
            get_aligned_value("words", position).alias("new"),
        )

    item_renames = {name: f"item_{name}" for name in ("words", "template")}
    literal_positions = F.filter(
        "matched", lambda position: ~_is_placeholder(get("item_template", position))
    )
    substitutions = array_distinct(
        transform(array_except("matched", "fixed"), get_substitution)
    )
    n_old, n_new = (size(array_distinct(f"slots.{side}")) for side in ("old", "new"))
    consistency = coalesce(try_divide(least(n_old, n_new), size("slots")), lit(1.0))
    return (
        excerpts.join(
            _build_templates(items).withColumnsRenamed(item_renames), "item_text"
        )
        .withColumn("equal", transform("item_words", is_word_match))
        .withColumn("alike", transform("item_template", is_template_match))
        .withColumn("copied", _positions_in_runs(col("equal"), _window_length(rules)))
        .withColumn("matched", _positions_in_runs(col("alike"), _window_length(rules)))
        .withColumn("fixed", literal_positions)
        .withColumn("slots", substitutions)
        .withColumn("consistency", consistency)
    )


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _find_leaked_items(alignments: DataFrame, rules: ContaminationRules) -> DataFrame:
    is_consistent = col("consistency") >= rules.consistency
    covered_positions = when(is_consistent, col("matched")).otherwise(col("copied"))
    has_enough_literals = 2 * col("n_fixed") >= _window_length(rules)
    return (
        alignments.groupBy("digest", "item_id", "item_text", "item_size")
        .agg(
            size(_collect_array_union(covered_positions)).alias("n_matched"),
            size(
                _collect_array_union(array_intersect(covered_positions, "fixed"))
            ).alias("n_fixed"),
            size(_collect_array_union(col("copied"))).alias("n_copied"),
        )
        .withColumn(
            "n_matched",
            when(has_enough_literals, col("n_matched")).otherwise(col("n_copied")),
        )
        .withColumn("coverage", col("n_matched") / col("item_size"))
        .withColumn("reparameterised", col("n_matched") > col("n_copied"))
        .where(
            (col("coverage") >= rules.coverage)
            | (col("n_copied") >= rules.copied_words)
        )
    )
