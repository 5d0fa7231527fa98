"""Entity resolution for accounts that likely belong to the same person despite different emails and logins.

Two accounts are candidates if their names match, allowing for a typo, and they share some *evidence* (the ``clues``
column): an email local part, an email domain, a cohort or a course. As in the Fellegi-Sunter model of record linkage
(JASA 1969), the less likely an agreement is to occur by chance, the more weight it gets.

A *block* contains the accounts that share a name variant and an evidence combination, so all its pairs have the same
confidence. Linking each member to one other is therefore enough to find every person, at one row per member. Nearly all
possible blocks would be singletons, so combinations only use evidence shared with an account that has a matching name.
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

from enrollsync.functions.text import ascii_lower, fold_case_and_accents
from enrollsync.model import USER_ID
from enrollsync.operators.graphs import connected_components
from enrollsync.operators.keyed import (
    repartition_by_row_count,
    lookup_join,
    prefilter_by_bitmap,
    union_all,
)
from enrollsync.operators.polls import get_latest_rows
from enrollsync.session import materialize
from enrollsync.sources.landing import Landing

# Assumed prior probabilities that an account's owner has a second account under the same name, or a similar one.
SAME_NAME_RATE = 0.02
SIMILAR_NAME_RATE = 0.004

# Evidence within a group is correlated, so at most one item per group is scored.
EVIDENCE_GROUPS = (("mailbox",), ("email_domain", "cohort"), ("course",))

_MAILBOX_SQL = r"regexp_replace(substring_index({0}, '@', 1), r'\+.*|[._-]', '')"
_EVIDENCE_SQL = f"""array_distinct(concat(
    array(
        struct('mailbox' AS clue, {_MAILBOX_SQL.format("email")} AS detail),
        struct('mailbox' AS clue, {_MAILBOX_SQL.format("login")} AS detail),
        struct('email_domain' AS clue, regexp_extract(email, '@([^@]+)$', 1) AS detail),
        struct('cohort' AS clue, lower(trim(custom_field_4)) AS detail)),
    transform(coalesce(course_ids, array()), course -> struct('course' AS clue, string(course) AS detail))))"""

_NAME_VARIANT_KEY = ["exact", "spelling"]
_EVIDENCE_KEY = ["clue", "detail"]


def _sort_words(text: Column) -> Column:
    return array_join(sort_array(regexp_extract_all(text, lit(r"\p{L}+"), 0)), " ")


def build_account_features(user_list: DataFrame, user_details: DataFrame) -> DataFrame:
    """Return the ``name``, ``outline`` and ``clues`` features of each account that has a first and last name.

    ``name`` is normalized for case, accents, punctuation and word order. ``outline`` is a skeleton key that also
    drops non-initial vowels and repeated letters, where spellings differ most.
    """
    details = get_latest_rows(
        user_details.selectExpr(
            "id", "src_ord", "custom_field_4", "courses.id AS course_ids"
        )
    )
    named_users = get_latest_rows(user_list).filter(
        r"first_name RLIKE r'\p{L}' AND last_name RLIKE r'\p{L}'"
    )
    full_name = translate(
        fold_case_and_accents(concat_ws(" ", "first_name", "last_name")), "'’", ""
    )
    accounts = named_users.select(
        "id",
        ascii_lower(trim("email")).alias("email"),
        ascii_lower(trim("login")).alias("login"),
        _sort_words(full_name).alias("name"),
        _sort_words(
            regexp_replace(full_name, r"(?<=\p{L})[aeiouy]|(\p{L})(?=\1)", "")
        ).alias("outline"),
    )
    return accounts.join(details, "id", "left").selectExpr(
        *accounts.columns, f"{_EVIDENCE_SQL} AS clues"
    )


def _deletion_variant_hashes(name: str) -> Column:
    """Hash a name and each of its single-character deletions. Names one typo apart share a hash.

    The hash is polynomial, so all variants are derived from the prefix hashes in time linear in the name's length.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    @arrow_udf("array<long>")
    def variant_hashes_udf(names: pa.Array) -> pa.Array:
        base, prime = 0x1F3D5B79A2C4E681, 2**61 - 1

        def hash_variants(text: str) -> list[int]:
            prefix_hashes = list(
                accumulate(
                    map(ord, text),
                    lambda acc, code: (acc * base + code) % prime,
                    initial=0,
                )
            )
            powers = accumulate(text, lambda power, _: power * base % prime, initial=1)
            terms = zip(prefix_hashes[-2::-1], prefix_hashes[::-1], powers)
            deletion_hashes = (
                (prefix_hashes[-1] + (before - after) * power) % prime
                for before, after, power in terms
            )
            return list({prefix_hashes[-1], *deletion_hashes})

        return pa.array(map(hash_variants, names.to_pylist()), pa.list_(pa.int64()))

    return variant_hashes_udf(name)


def _shared_name_variants(accounts: DataFrame) -> DataFrame:
    """Return the name and variant hashes each account shares, with the number of other accounts as ``namesakes``."""
    fuzzy_hashes = array_append(
        _deletion_variant_hashes("name"), xxhash64("outline")
    ).alias("similar")
    hashed = accounts.select("id", xxhash64("name").alias("name_hash"), fuzzy_hashes)
    by_match_type = hashed.selectExpr(
        "id",
        "name_hash",
        "explode(map(true, array(name_hash), false, similar)) (exact, forms)",
    )
    variants = materialize(
        by_match_type.withColumn("spelling", explode("forms")).drop("forms"),
        "spellings",
    )
    variant_stats = variants.groupBy(_NAME_VARIANT_KEY).agg(
        expr("count(*) - 1 AS namesakes"),
        expr("min(name_hash) != max(name_hash) AS names_differ"),
    )
    shared_variants = variant_stats.filter("if(exact, namesakes > 0, names_differ)")
    return lookup_join(variants, shared_variants, _NAME_VARIANT_KEY).select(
        "id", *_NAME_VARIANT_KEY, "namesakes"
    )


def _shared_evidence(accounts: DataFrame) -> DataFrame:
    """Return the evidence each account shares with others, with the probability of a random match as ``chance``."""
    n_other_accounts = max(accounts.count() - 1, 1)
    evidence = accounts.selectExpr("id", "inline(clues)").filter("detail != ''")
    # A value unique to one account matches nothing, and a value common to all accounts does not affect scores.
    probabilities = (
        evidence.groupBy(_EVIDENCE_KEY)
        .agg(expr(f"(count(*) - 1) / {n_other_accounts} AS chance"))
        .filter("chance NOT IN (0, 1)")
    )
    return lookup_join(evidence, probabilities, _EVIDENCE_KEY)


def _filter_shared_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keep rows whose ``keys`` hash occurs more than once. For unique rows, little more than the hash is shuffled."""
    hashed = rows.withColumn("key_hash", xxhash64(*keys))
    hash_counts = (
        repartition_by_row_count(hashed.select("key_hash"), ["key_hash"], rows.count())
        .groupBy("key_hash")
        .count()
    )
    shared_hashes = materialize(
        hash_counts.filter("count > 1").drop("count"), "shared-keys"
    )
    return lookup_join(
        prefilter_by_bitmap(hashed, shared_hashes, "key_hash"),
        shared_hashes,
        ["key_hash"],
    ).drop("key_hash")


def _evidence_by_name_variant(accounts: DataFrame) -> DataFrame:
    """Per account and name variant, collect into ``held`` the evidence shared with other accounts of that variant."""
    variants, evidence = (
        df.groupBy("id").agg(collect_list(struct(*fields)).alias(name))
        for name, df, fields in (
            (
                "spellings",
                _shared_name_variants(accounts),
                [*_NAME_VARIANT_KEY, "namesakes"],
            ),
            ("clues", _shared_evidence(accounts), [*_EVIDENCE_KEY, "chance"]),
        )
    )
    features = materialize(variants.join(evidence, "id"), "account-traits")
    exploded = features.selectExpr("id", "clues", "inline(spellings)").selectExpr(
        "* EXCEPT (clues)", "inline(clues)"
    )
    grouped = _filter_shared_keys(
        exploded, [*_NAME_VARIANT_KEY, *_EVIDENCE_KEY]
    ).groupBy("id", *_NAME_VARIANT_KEY, "namesakes")
    return grouped.agg(collect_list(struct(*_EVIDENCE_KEY, "chance")).alias("held"))


def _evidence_combinations(evidence: DataFrame) -> DataFrame:
    """Expand ``held`` into all ``clues`` combinations with at most one item per group, and their joint ``chance``."""
    combinations = evidence.withColumn("clues", F.slice("held", 1, 0))
    for group in EVIDENCE_GROUPS:
        options = array_append(
            F.filter("held", lambda item: item["clue"].isin(*group)), None
        )
        combinations = combinations.withColumn("next", explode(options))
        combinations = combinations.withColumn(
            "clues", array_append("clues", col("next"))
        )
    non_empty = (
        combinations.drop("held", "next")
        .withColumn("clues", array_compact("clues"))
        .filter("size(clues) > 0")
    )
    return non_empty.selectExpr(
        "*",
        "aggregate(clues.chance, 1D, (product, chance) -> product * chance) AS chance",
    )


def _min_compatible_matches(members: DataFrame) -> DataFrame:
    """Match each ``account`` to the lowest ``other`` in its ``block`` with a different email and login, if any.

    Each account starts with the block's minimum. On a conflict, it excludes the shared email or login and retries,
    so both are excluded after two conflicts. Accounts with the same exclusions share one lookup.
    """
    pending = members.withColumns({"barred_email": lit(""), "barred_login": lit("")})
    matches = []
    search_keys = ["block", "barred_email", "barred_login"]
    for _ in range(3):
        candidates = lookup_join(
            members, pending.select(search_keys).distinct(), ["block"]
        )
        candidates = candidates.filter(
            "account.email != barred_email AND account.login != barred_login"
        )
        min_candidates = candidates.groupBy(search_keys).agg(
            F.min("account").alias("other")
        )
        pairs = materialize(
            lookup_join(pending, min_candidates, search_keys), "partners"
        )
        conflicts = {
            name: col(f"account.{name}") == col(f"other.{name}")
            for name in ("email", "login")
        }
        matches.append(pairs.filter(~conflicts["email"] & ~conflicts["login"]))
        exclusions = {
            f"barred_{name}": when(conflict, col(f"account.{name}"))
            for name, conflict in conflicts.items()
        }
        pending = pairs.filter(conflicts["email"] | conflicts["login"])
        pending = pending.withColumns(
            {name: coalesce(value, name) for name, value in exclusions.items()}
        ).drop("other")
    return union_all(matches)


def match_accounts(accounts: DataFrame, min_confidence: float) -> DataFrame:
    """Return account links with ``name_match``, ``evidence`` and a ``confidence`` of at least ``min_confidence``."""
    # Confidence is the expected number of true matches divided by the expected number of true and random matches.
    prior = when(col("exact"), SAME_NAME_RATE).otherwise(SIMILAR_NAME_RATE)
    confidence = prior / (prior + col("namesakes") * col("chance"))
    blocks = _evidence_combinations(_evidence_by_name_variant(accounts)).withColumn(
        "confidence", confidence
    )
    blocks = materialize(
        blocks.filter(col("confidence") >= min_confidence), "confident-blocks"
    )
    # Fall back to the account id so that a missing email or login never conflicts with another account's.
    identifiers_sql = ", ".join(
        f"coalesce('=' || nullif({name}, ''), string(id)) AS {name}"
        for name in ("email", "login")
    )
    members = (
        _filter_shared_keys(blocks, [*_NAME_VARIANT_KEY, "clues"])
        .join(accounts.drop("clues"), "id")
        .selectExpr(
            "struct(exact, spelling, clues) AS block",
            f"struct(id, {identifiers_sql}, xxhash64(name) AS name) AS account",
            "confidence",
        )
    )
    pairs = _min_compatible_matches(materialize(members, "account-blocks")).groupBy(
        greatest("account.id", "other.id").alias(USER_ID),
        least("account.id", "other.id").alias("same_as_user_id"),
    )
    return pairs.agg(
        expr("if(any(account.name = other.name), 'same', 'similar') AS name_match"),
        expr(
            "array_join(sort_array(array_distinct(flatten(collect_set(block.clues.clue)))), ',') AS evidence"
        ),
        F.max("confidence").alias("confidence"),
    )


def match_same_person(
    spark: SparkSession, input_dir: str, min_confidence: float = 0.5
) -> DataFrame:
    """Find accounts that likely belong to the same person despite different emails and logins.

    Each row links two accounts and lists the ``evidence`` they share besides the name. ``person_id`` is the lowest
    account id in the connected component; the other accounts can be merged into its CRM contact.
    """
    landing = Landing(spark, input_dir)
    accounts = materialize(
        build_account_features(landing["user_list"], landing["user_details"]),
        "accounts",
    )
    links = materialize(match_accounts(accounts, min_confidence), "account-links")
    components = connected_components(links.select(USER_ID, "same_as_user_id"))
    person_ids = components.groupBy("component").agg(F.min("node").alias("person_id"))
    return lookup_join(
        lookup_join(links, components.toDF(USER_ID, "component"), [USER_ID]),
        person_ids,
        ["component"],
    ).select(
        USER_ID, "same_as_user_id", "person_id", "name_match", "evidence", "confidence"
    )
