"""PII replacement with realistic surrogates, using only built-in Spark functions.

Detects email and IP addresses, phone, card, bank account and social security numbers, secrets, and
person names (see ``people``). An *entity* is the normalised form of such a value: a phone number is
the same entity with or without brackets or a calling code, as is a name in uppercase or in another
Russian grammatical case. Given and family names are separate entities, so "Anna Weber", "Ms Weber"
and "Anna" are replaced consistently.

Across the corpus, each entity has exactly one surrogate, distinct entities of the same kind have
distinct surrogates, and no surrogate collides with a real entity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.errors import ConstraintError
from ordermesh.frames import union_all
from ordermesh.llm import name_patterns, people
from ordermesh.llm import pii_patterns as patterns
from ordermesh.llm.columns import text_or_empty, unpack_row
from ordermesh.llm.surrogates import split_characters, luhn_sum, propose_surrogate
from ordermesh.sources.scratch import Scratch

# If half of a format's values are free, one entity in a trillion exhausts this many attempts.
MAX_ATTEMPTS = 40

# Entity kinds that are compared ignoring punctuation, and those compared ignoring case.
_GROUPED_KINDS = ("card", "iban", "national_id", "phone")
_CASE_INSENSITIVE_KINDS = ("email", "ipv6")
_ENTITY_KEY_COLUMNS = ["kind", "value"]


def pseudonymize(
    docs: DataFrame, key: bytes, scratch: Scratch, count_as: str | None = "n_replaced"
) -> DataFrame:
    """Return ``docs`` with PII replaced by surrogates throughout the ``text`` column.

    Surrogates preserve number formatting, check digit validity, and the script, role and gender of
    names. Text without PII, including null or empty text, is unchanged. Every row is returned once,
    identical texts stay identical, and empty input gives empty output. Only rows that may contain
    PII are shuffled.

    Args:
        key: secret that determines the surrogates. It can be recovered from Spark's query plans, so
            protect event logs as carefully as the key itself.
        count_as: optional column for the replacement count; overwrites any column of that name.

    Raises:
        ConstraintError: if the corpus leaves too few unused values of a format for surrogates.
    """
    return union_all(split_and_pseudonymize(docs, key, scratch, count_as))


def split_and_pseudonymize(
    docs: DataFrame, key: bytes, scratch: Scratch, count_as: str | None = "n_replaced"
) -> tuple[DataFrame, DataFrame]:
    """Like ``pseudonymize``, but split into rows that may contain PII and all other rows.

    The second DataFrame does not depend on scratch storage.
    """
    rows = docs.select(F.struct("*").alias("row"))
    text = F.col("row.text")
    is_flagged = _may_contain_pii(text_or_empty(text))
    flagged = scratch.keep(
        rows.filter(is_flagged).withColumn("digest", F.unhex(F.sha2(text, 256)))
    )
    matches = scratch.keep(
        flagged.select(
            "digest",
            F.regexp_extract_all(text, F.lit(patterns.POSSIBLE_MENTION), 0).alias(
                "mentions"
            ),
            F.regexp_extract_all(text, F.lit(name_patterns.NAME_IN_CONTEXT), 0).alias(
                "phrases"
            ),
            F.regexp_extract_all(text, F.lit(patterns.CARD_AFTER_KEYWORD), 1).alias(
                "cards"
            ),
        ).distinct()
    )
    names = people.extract_name_words(matches, docs.select("text"), scratch)
    mentions = scratch.advance(matches, _extract_mentions(matches, names))
    most_common_style = F.mode("style", deterministic=True).alias("style")
    entities = (
        mentions.filter("personal").groupBy(*_ENTITY_KEY_COLUMNS).agg(most_common_style)
    )
    surrogates = assign_surrogates(entities, key, scratch)

    # A number is the same entity everywhere, but a word may be a name in one text and not another.
    is_replaced = F.isnotnull("surrogate") & (
        F.col("personal") | (F.col("kind") != "name")
    )
    replacement = F.when(is_replaced, _format_surrogate()).otherwise(F.col("mention"))
    ordered = F.sort_array(F.collect_list(F.struct("place", "replacement")))[
        "replacement"
    ]
    replacements = scratch.advance(
        mentions,
        mentions.join(surrogates, _ENTITY_KEY_COLUMNS, "left")
        .withColumn("replacement", replacement)
        .groupBy("digest")
        .agg(ordered.alias("replacements"), F.count_if(is_replaced).alias("replaced")),
    )

    def build_count_column(n_replaced: Column) -> dict[str, Column]:
        return (
            {count_as: F.coalesce(n_replaced, F.lit(0)).cast("long")}
            if count_as
            else {}
        )

    rewritten = _interleave(
        F.split(text, patterns.POSSIBLE_MENTION), F.col("replacements")
    )
    rewritten = F.when(F.col("replaced") > 0, rewritten).otherwise(text)
    with_replacements = flagged.join(replacements, "digest", "left")
    return (
        unpack_row(
            with_replacements, text=rewritten, **build_count_column(F.col("replaced"))
        ),
        unpack_row(rows.filter(~is_flagged), **build_count_column(F.lit(0))),
    )


def assign_surrogates(entities: DataFrame, key: bytes, scratch: Scratch) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a collision-free ``surrogate`` in its ``style``.

    Each attempt generates one candidate per pending entity. Candidates that match a real value or
    an assigned surrogate are rejected, and ties go to the entity with the smallest value. The
    remaining entities are retried in the same format.
    """
    pending = entities = scratch.keep(entities)
    reserved = [entities.select("kind", F.col("value").alias("surrogate"))]
    assignments = []
    for attempt in range(MAX_ATTEMPTS):
        candidates = pending.select(
            *_ENTITY_KEY_COLUMNS,
            F.explode(F.array(propose_surrogate(key, attempt))).alias("surrogate"),
        )
        accepted = scratch.keep(
            candidates.join(union_all(reserved), ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
        )
        assignments.append(accepted)
        reserved.append(accepted.drop("value"))
        if accepted.count() == pending.count():
            return union_all(assignments)
        pending = scratch.keep(pending.join(accepted, _ENTITY_KEY_COLUMNS, "left_anti"))
    kinds = sorted(kind for (kind,) in pending.select("kind").distinct().collect())
    raise ConstraintError(
        f"too few unused values of the same format are left for {kinds}"
    )


def _may_contain_pii(text: Column) -> Column:
    has_identifier = text.rlike(patterns.IDENTIFIER_PREFILTER) & text.rlike(
        patterns.ANY_IDENTIFIER
    )
    return has_identifier | text.rlike(name_patterns.NAME_CANDIDATE)


def _extract_mentions(matches: DataFrame, names: DataFrame) -> DataFrame:
    """Return each candidate mention with its position (``place``), entity and ``personal`` flag."""
    mention, kind, body, value = map(F.col, ("mention", "kind", "body", "value"))
    regexes = {
        "name": f"(?!{patterns.SECRET}){name_patterns.WORD}",
        **patterns.IDENTIFIER_PATTERNS,
    }
    kinds = [
        F.when(mention.rlike(f"^(?:{regex})$"), name) for name, regex in regexes.items()
    ]
    prefixes = [
        F.when(kind == name, F.regexp_extract(mention, prefix, 0))
        for name, prefix in patterns.PUBLIC_PREFIXES.items()
    ]
    canonical_value = (
        F.when(kind == "name", people.lemma(body))
        .when(kind.isin(*_GROUPED_KINDS), F.regexp_replace(body, r"\P{Alnum}", ""))
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), F.lower(body))
        .otherwise(body)
    )
    known_cards = matches.select(
        "digest", F.explode(F.array_distinct("cards")), F.lit("announced")
    )
    is_ambiguous_card = (kind == "card") & mention.rlike(patterns.AMBIGUOUS_CARD)
    is_valid_card = value.rlike(patterns.CARD_ISSUER) & (luhn_sum(value) % 10 == 0)
    is_pii_by_format = F.when(is_ambiguous_card, is_valid_card).otherwise(
        kind != "name"
    )
    return (
        matches.select("digest", F.posexplode("mentions").alias("place", "mention"))
        .withColumn("kind", F.coalesce(*kinds, F.lit("secret")))
        .withColumn("prefix", F.coalesce(*prefixes, F.lit("")))
        .withColumn("body", F.substr(mention, F.length("prefix") + 1))
        .withColumn("value", canonical_value)
        .join(names.union(known_cards), ["digest", "value"], "left")
        .withColumn("personal", F.isnotnull("style") | is_pii_by_format)
    )


def _format_surrogate() -> Column:
    """Format the entity's surrogate with the mention's prefix, punctuation and case."""
    kind = F.col("kind")
    body = F.col("body")
    surrogate = F.col("surrogate")
    punctuated = _interleave(F.split(body, r"\p{Alnum}"), split_characters(surrogate))
    cased_chars = F.zip_with(
        split_characters(body),
        split_characters(surrogate),
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    return F.concat(
        "prefix",
        F.when(kind == "name", people.inflect(surrogate, body, F.col("style")))
        .when(kind.isin(*_GROUPED_KINDS), punctuated)
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), F.array_join(cased_chars, ""))
        .otherwise(surrogate),
    )


def _interleave(segments: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(segments, values, lambda a, b: F.concat_ws("", a, b)), ""
    )
