"""Detect duplicate registrar records using probabilistic record linkage.

Pairs are scored as in Fellegi and Sunter, "A Theory for Record Linkage" (1969): each shared trait
adds a match weight, in bits, that grows with its rarity. A placeholder id shared by hundreds, or a
campus-wide section, therefore carries little weight and needs no exclusion list.

Records are compared within blocks. The broadest blocking keys are the campus id and the name,
allowing for a one-letter edit. Each block is also sub-blocked by every other trait that could raise
a pair's score: the remaining name parts, the id and, for oversized blocks, a section. However
common their name, two records therefore appear in the block keyed on all their shared traits.
Blocks within the size limit are compared pairwise. Oversized blocks are deduplicated by profile;
if still oversized, their records are paired only with the oldest, which is the merge target.
"""

from __future__ import annotations

import math
import re
import unicodedata
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    left,
    length,
    lit,
    log2,
    lower,
    regexp_replace,
    sequence,
    struct,
    substr,
    substring,
    translate,
    upper,
    when,
    xxhash64,
)

from rosterbridge.functions.columns import fill_null
from rosterbridge.functions.people import is_placeholder
from rosterbridge.functions.text import empty_as_null, strip
from rosterbridge.operators.joins import lookup, semi_join
from rosterbridge.operators.ranking import number_rows
from rosterbridge.operators.reshape import union_by_name
from rosterbridge.plans.extracts import SEAT_KEY, SECTION_KEY
from rosterbridge.sinks.scratch import materialize, release

# Prior probability that a person has a duplicate record.
DUPLICATE_RATE = 0.01
# Score penalties, in bits. Last names change more often than first names do.
FIRST_NAME_MISMATCH_PENALTY = 7.0
LAST_NAME_MISMATCH_PENALTY = 4.0
LAST_NAME_TYPO_PENALTY = 3.0
MIDDLE_NAME_MISMATCH_PENALTY = 4.0
DISJOINT_SCHEDULE_PENALTY = 2.0

# Blocks larger than this are oversized. This bounds the comparisons per record in any one block.
MAX_PAIRWISE_BLOCK_SIZE = 16

# Unicode ranges for accented Latin letters and combining accents.
_LATIN_CODES = (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))
_ACCENTS = r"[\u0300-\u036F]"
_UNACCENTED_LETTERS = {
    chr(code): named[1].lower()
    for code in _LATIN_CODES
    if (
        named := re.match(
            r"LATIN SMALL LETTER (\w) WITH ", unicodedata.name(chr(code), "")
        )
    )
}


def _normalize_name(col_name: str) -> Column:
    """Lowercase a name and strip accents, whitespace and punctuation; return null if empty."""
    unaccented = translate(
        lower(col_name),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    return empty_as_null(
        regexp_replace(unaccented, rf"[^\p{{L}}\p{{M}}\p{{N}}]+|{_ACCENTS}", "")
    )


def _normalize_identities(identities: DataFrame) -> DataFrame:
    """Normalise all current and former ids and names, replacing placeholder names with null."""

    def clean_name(col_name: str) -> Column:
        return when(~is_placeholder(col_name), _normalize_name(col_name))

    return identities.select(
        "pidm",
        empty_as_null(upper(strip("campus_id"))).alias("id"),
        clean_name("first_name").alias("first"),
        clean_name("last_name").alias("last"),
        substring(_normalize_name("mi"), 1, 1).alias("middle"),
    ).distinct()


def _with_deletion_variants(records: DataFrame) -> DataFrame:
    """Explode each record into rows for its last name and each single-character deletion of it.

    Two names one edit apart always have one of these ``spelling`` values in common.
    """
    position = col("place")
    return (
        records.withColumn("place", explode(sequence(lit(0), length("last"))))
        .withColumn(
            "spelling", concat(left("last", position), substr("last", position + 2))
        )
        .drop("place")
    )


def _explode_key_hashes(df: DataFrame, *keys: tuple[str, ...]) -> DataFrame:
    """Explode each row into one row per composite key with no null columns, adding the key's hash
    as ``token`` and the name of its last column as ``trait``."""
    tokens = [
        when(
            concat(*key_cols).isNotNull(),
            struct(
                lit(key_cols[-1]).alias("trait"),
                xxhash64(lit("+".join(key_cols)), *key_cols).alias("token"),
            ),
        )
        for key_cols in keys
    ]
    return df.select("*", inline(array(*tokens))).filter(col("token").isNotNull())


def _key_combinations(
    base_cols: tuple[str, ...], *optional_cols: str
) -> list[tuple[str, ...]]:
    """Return ``base_cols`` combined with each subset of ``optional_cols``."""
    sizes = range(len(optional_cols) + 1)
    return [
        (*base_cols, *subset)
        for size in sizes
        for subset in combinations(optional_cols, size)
    ]


def _with_block_stats(members: DataFrame) -> DataFrame:
    """Drop singleton blocks; add block ``size``, ``oldest`` pidm and a ``crowded`` (oversized) flag."""
    block_stats = members.groupBy("token").agg(
        F.min("pidm").alias("oldest"), count("*").alias("size")
    )
    members_with_stats = lookup(members, block_stats.filter(col("size") > 1), ["token"])
    return members_with_stats.withColumn(
        "crowded", col("size") > MAX_PAIRWISE_BLOCK_SIZE
    )


def _build_blocks(records: DataFrame) -> DataFrame:
    """Block records by name and id, adding block stats and each member's ``profile`` hash."""
    # A deletion variant forms a block only if different names share it. The alphabet bounds the
    # number of names per variant, so the window partitions do not grow with the data.
    spelling_window = Window.partitionBy(xxhash64("first", "spelling"))
    variants = (
        _with_deletion_variants(records.select("first", "last").dropna().distinct())
        .withColumn(
            "unites",
            F.min("last").over(spelling_window) < F.max("last").over(spelling_window),
        )
        .filter("unites")
    )
    exact_keys = _key_combinations(("id",), "first", "last", "middle")
    exact_keys += _key_combinations(("first", "last"), "middle")
    fuzzy_keys = _key_combinations(("first", "spelling"), "id", "middle")
    members = union_by_name(
        [
            _explode_key_hashes(records, *exact_keys),
            _explode_key_hashes(
                lookup(records, variants, ["first", "last"]), *fuzzy_keys
            ),
        ]
    )
    profile_hash = xxhash64("id", "first", "last", "middle")
    return _with_block_stats(
        members.groupBy("token", "pidm").agg(F.min(profile_hash).alias("profile"))
    )


def _split_oversized_blocks(oversized_blocks: DataFrame, seats: DataFrame) -> DataFrame:
    """Split each oversized block into one sub-block per section and one of its distinct profiles."""
    section_members = lookup(seats, oversized_blocks, ["pidm"]).select(
        xxhash64("token", *SECTION_KEY), "pidm"
    )
    profiles = oversized_blocks.groupBy("token", "profile").agg(
        F.min("pidm").alias("pidm")
    )
    return _with_block_stats(profiles.drop("profile").union(section_members))


def _generate_candidate_pairs(blocks: DataFrame) -> DataFrame:
    """Return distinct ``(pidm, lowest)`` candidate pairs from ``_with_block_stats`` output."""
    oversized_blocks = blocks.filter("crowded")
    small_blocks = blocks.filter(~col("crowded"))
    small_block_pairs = small_blocks.join(
        small_blocks.select("token", col("pidm").alias("lowest")), "token"
    )
    pairs = small_block_pairs.select("pidm", "lowest").union(
        oversized_blocks.select("pidm", "oldest")
    )
    return pairs.filter(col("lowest") < col("pidm")).distinct()


def _compute_trait_weights(
    records: DataFrame,
    candidate_pidms: DataFrame,
    seats: DataFrame,
    registrations: DataFrame,
    person_count: int,
) -> DataFrame:
    """Return ``(pidm, trait, token, bits)``: candidates' traits, weighted by population rarity."""

    def rarity_bits(frequency: Column) -> Column:
        return greatest(log2(person_count / frequency), lit(0.0)).alias("bits")

    all_traits = _explode_key_hashes(
        records, ("id",), ("first",), ("last",), ("middle",)
    )
    token_weights = all_traits.groupBy("token").agg(rarity_bits(count_distinct("pidm")))
    candidate_traits = lookup(
        semi_join(all_traits, candidate_pidms), token_weights, ["token"]
    )
    # Deletion variants inherit the weight of the original last name.
    last_names = candidate_traits.filter(col("trait") == "last").drop("trait", "token")
    section_weights = registrations.groupBy(*SECTION_KEY).agg(rarity_bits(count("*")))
    traits = union_by_name(
        [
            candidate_traits,
            _explode_key_hashes(_with_deletion_variants(last_names), ("spelling",)),
            _explode_key_hashes(
                lookup(seats, section_weights, SECTION_KEY),
                ("term_code",),
                (*SECTION_KEY,),
            ),
        ]
    )
    return traits.groupBy("pidm", "trait", "token").agg(F.max("bits").alias("bits"))


def _with_match_weights(pairs: DataFrame, traits: DataFrame) -> DataFrame:
    """Add the weight of each pair's rarest shared value per trait (null if none), and flags for
    the name parts present in each record."""
    # A record is paired with few older records per block, so this join cannot fan out by block size.
    pair_traits = lookup(traits, pairs, ["pidm"])
    shared_traits = semi_join(
        pair_traits, traits.select(col("pidm").alias("lowest"), "token")
    )
    trait = col("trait")
    match_weights = shared_traits.groupBy("pidm", "lowest").agg(
        *[
            F.max(when(trait == name, col("bits"))).alias(name)
            for name in (
                "id",
                "first",
                "last",
                "spelling",
                "middle",
                "term_code",
                "crn",
            )
        ],
        count_if(trait == "crn").alias("shared_sections"),
    )
    presence_flags = [
        F.max(trait == name).alias(name) for name in ("first", "middle", "last")
    ]
    name_presence = traits.groupBy("pidm").agg(struct(*presence_flags).alias("has"))
    match_weights = lookup(match_weights, name_presence, ["pidm"])
    return lookup(match_weights, name_presence.toDF("lowest", "lowest_has"), ["lowest"])


def find_duplicate_candidates(
    identities: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Return record pairs with a match probability above 0.5, ranked by descending score."""
    records = materialize(_normalize_identities(identities))
    person_count = max(records.select("pidm").distinct().count(), 1)
    blocks = materialize(_build_blocks(records))
    candidate_pidms = blocks.select("pidm")
    seats = materialize(
        semi_join(registrations.select(*SEAT_KEY), candidate_pidms).distinct()
    )
    traits = materialize(
        _compute_trait_weights(
            records, candidate_pidms, seats, registrations, person_count
        )
    )
    pairs = _generate_candidate_pairs(
        union_by_name(
            [blocks, _split_oversized_blocks(blocks.filter("crowded"), seats)]
        )
    )

    def both_have(name_part: str) -> Column:
        return col("has")[name_part] & col("lowest_has")[name_part]

    def mismatch_weight(name_part: str, penalty: float) -> Column:
        """Return ``-penalty``, or 0 if either record is missing the name part."""
        return when(both_have(name_part), -penalty).otherwise(0.0)

    typo_weight = col("spelling") - LAST_NAME_TYPO_PENALTY
    same_term = col("term_code").isNotNull()
    score = (
        fill_null("id", 0.0)
        + coalesce("first", mismatch_weight("first", FIRST_NAME_MISMATCH_PENALTY))
        + coalesce(
            "last", typo_weight, mismatch_weight("last", LAST_NAME_MISMATCH_PENALTY)
        )
        + coalesce("middle", mismatch_weight("middle", MIDDLE_NAME_MISMATCH_PENALTY))
        + coalesce("crn", when(same_term, -DISJOINT_SCHEDULE_PENALTY), lit(0.0))
        + math.log2(DUPLICATE_RATE / person_count)
    )
    last_name_match = (
        when(col("last").isNotNull(), "same")
        .when(col("spelling").isNotNull(), "similar")
        .when(both_have("last"), "different")
    )
    likely_duplicates = (
        _with_match_weights(pairs, traits)
        .select(
            col("lowest").alias("pidm"),
            col("pidm").alias("duplicate_pidm"),
            F.round(score, 3).alias("score"),
            col("id").isNotNull().alias("shared_id"),
            col("first").isNotNull().alias("same_first_name"),
            last_name_match.otherwise("unknown").alias("last_name_match"),
            "shared_sections",
        )
        .filter(col("score") > 0)
    )
    order = [desc("score"), "pidm", "duplicate_pidm"]
    ranked = number_rows(likely_duplicates, [], order, "rank", "pairs")
    release(records, blocks, seats, traits)
    return ranked.select("rank", *likely_duplicates.columns)
