"""License detection using an exact set-containment join of text blocks and templates in Spark SQL.

Each text is split into word blocks with 50% overlap. A template is compared with the blocks whose
stride is its length rounded up to a power of two, so every occurrence fits entirely within some
block. A block matches if it contains enough of the template's distinct words.

Words are ranked by ascending corpus frequency. A block and a template with enough overlap must
share a word in their prefixes, so only the prefixes are joined. Length and position filters then
prune most candidate pairs before any intersection is computed. The templates are bounded in size
and broadcast, so blocks are never shuffled and no word becomes a hot key.

Words are lowercased runs of ASCII letters, digits and non-ASCII characters. Null text is treated as
empty. Rows with the same id, including null, form one document whose matches are deduplicated.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldcast.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate
from yieldcast.llm.tables import literal, literal_table, text_or_empty

MAX_TEMPLATE_WORDS = 1_000_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NO_TOKEN = -1


def find_matching_blocks(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES, percent: int = 80
) -> DataFrame:
    """Find blocks that contain ``percent`` of a template's words, or an entire exact phrase.

    Returns ``doc_id``, ``block_start`` (0-based word offset), ``template_no``, ``label``,
    ``containment`` and ``places``, the offsets of exact matches starting in the block's first half.
    """
    word_lists = [
        re.findall(_WORD_PATTERN, template.text.lower()) for template in templates
    ]
    if (
        not word_lists
        or not all(word_lists)
        or sum(map(len, word_lists)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"needs templates with words, at most {MAX_TEMPLATE_WORDS:,} in all"
        )
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    tokens = _rank_tokens_by_frequency(
        docs, {word for words in word_lists for word in words}
    )
    entries = [
        _build_template_entry(i, template, [tokens[word] for word in words], percent)
        for i, (template, words) in enumerate(zip(templates, word_lists, strict=True))
    ]
    prefixes = [
        {"token": token, "template_rest": len(entry["wanted"]) - pos}
        | {name: entry[name] for name in ("template_no", "stride", "needed")}
        for entry in entries
        for pos, token in enumerate(
            entry["wanted"][: len(entry["wanted"]) - entry["needed"] + 1]
        )
    ]
    index = literal_table(
        docs.sparkSession,
        prefixes,
        "token int, stride int, template_no int, needed int, template_rest int",
    )
    template_details = literal_table(
        docs.sparkSession,
        entries,
        "template_no int, label string, exact boolean, wanted array<int>, wording array<int>",
    )
    pairs = _explode_block_prefixes(docs, tokens, prefixes).join(
        F.broadcast(index), ["token", "stride"]
    )
    length_filter = F.size("held") >= F.col("needed")
    position_filter = F.least("block_rest", "template_rest") >= F.col("needed")
    pairs = pairs.where(length_filter & position_filter)
    return _verify_candidates(pairs.join(F.broadcast(template_details), "template_no"))


def scan(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    percent: int = 80,
    base: Sequence[LicenseTemplate] = BASE_PHRASES,
) -> DataFrame:
    """Return one row per document with ``n_words``, ``labels`` and ``score`` (maximum containment).

    For templates in ``base``, also returns the number of exact matches (``n_base``), the first and
    last match offsets (null if none) and their ``base_labels``. Labels are deduplicated, sorted
    and comma-separated. A document with no match has empty labels and a score of 0.
    """
    is_base = F.col("template_no").isin(
        [i for i, tmpl in enumerate(templates) if tmpl in base]
    )
    matches = find_matching_blocks(docs, templates, percent).distinct()
    matches = matches.withColumn("places", F.when(is_base, F.col("places")))
    lengths = docs.select(
        "doc_id", F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).alias("n_words")
    )

    def concat_labels(label: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(label)), ",")

    combined = lengths.unionByName(matches, allowMissingColumns=True)
    return combined.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.coalesce(F.sum(F.array_size("places")), F.lit(0)).alias("n_base"),
        F.min(F.array_min("places")).cast("long").alias("first_word"),
        F.max(F.array_max("places")).cast("long").alias("last_word"),
        concat_labels(F.when(F.array_size("places") > 0, F.col("label"))).alias(
            "base_labels"
        ),
        concat_labels(F.col("label")).alias("labels"),
        F.coalesce(F.max("containment"), F.lit(0.0)).alias("score"),
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _rank_tokens_by_frequency(docs: DataFrame, vocabulary: set[str]) -> dict[str, int]:
    """Assign ids to template words by ascending corpus frequency. Other words cannot match."""
    words = docs.select(F.explode(_extract_words()).alias("word"))
    in_vocabulary = "word IN ({})".format(
        ", ".join(f"'{word}'" for word in sorted(vocabulary))
    )
    counts = dict(words.where(in_vocabulary).groupBy("word").count().collect())
    ranked = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))
    return {word: token for token, word in enumerate(ranked)}


def _build_template_entry(
    idx: int, template: LicenseTemplate, tokens: list[int], percent: int
) -> dict:
    token_set = sorted(set(tokens))
    return {
        "template_no": idx,
        "label": template.label,
        "exact": template.exact,
        "wording": tokens,
        "wanted": token_set,
        "needed": (
            len(token_set) if template.exact else -(-percent * len(token_set) // 100)
        ),
        "stride": max(8, 1 << (len(tokens) - 1).bit_length()),
    }


def _encode_words(words: Column, tokens: Mapping[str, int]) -> Column:
    """Map words to token ids, using small hash buckets because Spark scans maps linearly."""
    buckets: list[dict[str, int]] = [{} for _ in range(2 * len(tokens))]
    for word, token in tokens.items():
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = token
    hash_table = literal(buckets, "array<map<string, int>>")

    def lookup_token(word: Column) -> Column:
        bucket = F.get(
            hash_table, (F.crc32(word.cast("binary")) % len(buckets)).cast("int")
        )
        return F.coalesce(F.try_element_at(bucket, word), F.lit(_NO_TOKEN))

    return F.transform(words, lookup_token)


def _explode_block_prefixes(
    docs: DataFrame, tokens: Mapping[str, int], index: list[dict]
) -> DataFrame:
    """Emit a row per prefix ``token`` of each block, with its ``words`` and token set ``held``."""
    indexed = {entry["token"] for entry in index}
    prefix_words = literal(
        [word for word in tokens if tokens[word] in indexed], "array<string>"
    )
    block_specs = [
        {
            "stride": stride,
            "least": min(e["needed"] for e in index if e["stride"] == stride),
        }
        for stride in sorted({entry["stride"] for entry in index})
    ]
    # Skip texts that contain no template prefix word, since none of their blocks can match.
    texts = docs.where(F.arrays_overlap(_extract_words(), prefix_words)).select(
        "doc_id",
        _encode_words(_extract_words(), tokens).alias("text"),
        literal(block_specs, "array<struct<stride int, least int>>").alias("cuts"),
    )
    blocks = texts.selectExpr(
        "doc_id",
        """inline(flatten(transform(cuts, cut ->
            transform(sequence(0, size(text) - 1, cut.stride), start -> named_struct(
                'stride', cut.stride, 'least_needed', cut.least, 'block_start', start,
                'words', slice(text, start + 1, 2 * cut.stride))))))""",
    )
    token_set = F.sort_array(F.array_distinct(F.array_remove("words", _NO_TOKEN)))
    prefix = "slice(held, 1, greatest(size(held) - least_needed + 1, 0))"
    blocks = blocks.withColumn("held", token_set)
    prefixes = blocks.selectExpr("*", f"posexplode({prefix}) AS (place, token)")
    return prefixes.withColumn("block_rest", F.size("held") - F.col("place"))


def _verify_candidates(pairs: DataFrame) -> DataFrame:
    """Verify candidate pairs of blocks and templates.

    The join emits a pair once per shared prefix token. Keeping only the row for the first token
    deduplicates the pairs without a shuffle.
    """
    pairs = pairs.withColumn("common", F.array_intersect("held", "wanted"))
    matches = pairs.where(
        "size(common) >= needed AND array_min(common) = token"
    ).selectExpr(
        "doc_id",
        "block_start",
        "template_no",
        "label",
        "exact",
        "size(common) / size(wanted) AS containment",
        """filter(sequence(block_start, block_start + stride - 1),
            place -> slice(words, place - block_start + 1, size(wording)) = wording) AS places""",
    )
    return matches.where("NOT exact OR size(places) > 0").drop("exact")
