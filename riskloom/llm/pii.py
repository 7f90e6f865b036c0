"""Information-theoretic PII sanitisation using only Spark SQL functions.

Protected entities are detected with regular expressions. The remaining text can still disclose them, so the disclosure
risk of each term t for each entity e is estimated from the corpus: the pointwise mutual information
log P(e | t) / P(e), divided by the entity's information content -log P(e). Terms at or above a threshold are replaced
by their generalised form if that is below the threshold, and are removed otherwise.
This follows Sánchez and Batet, "C-sanitized" (2016).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    lower,
    substring,
    transform,
    when,
    xxhash64,
)

from riskloom.functions.sql import literal
from riskloom.llm.corpus import (
    MAX_BROADCAST_KEYS,
    broadcast_if_small,
    fold_into_list,
    row_key,
    select_texts,
)
from riskloom.operators.frames import (
    aggregate,
    with_columns,
    with_columns_evaluated_once,
)
from riskloom.operators.lookups import salted_join
from riskloom.session import materialize


@dataclass(frozen=True)
class PiiRule:
    """A rule that detects PII as the leftmost non-overlapping matches of ``pattern``.

    ``hint`` is a SQL predicate that prefilters texts, and ``valid`` is one that validates each matched ``value``.
    """

    name: str
    pattern: str
    hint: str = "true"
    valid: str = "true"
    canonical: str = "lower(found.value)"


_DIGITS_SQL = "regexp_replace(found.value, '[^0-9]', '')"
_LUHN_SUM_SQL = f"""aggregate(
    transform(regexp_extract_all(reverse({_DIGITS_SQL}), '.', 0), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, product) -> total + product % 10 + int(product > 9))"""
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_TERM_CHARACTER = r"\p{L}\p{M}\p{N}"

# The possessive quantifiers and lookbehinds do not affect the matches. They keep matching linear on long runs and
# avoid regex stack overflows.
IDENTIFIER_RULES = (
    PiiRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="contains(text, '@')",
    ),
    PiiRule(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint=r"text RLIKE r'\.[0-9]++\.[0-9]'",
        valid=rf"found.value RLIKE r'\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z'",
    ),
    PiiRule(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint="text RLIKE '[0-9][0-9 -]{11}'",
        valid=f"IF(length({_DIGITS_SQL}) BETWEEN 12 AND 19, {_LUHN_SUM_SQL} % 10 = 0, false)",
        canonical=_DIGITS_SQL,
    ),
    PiiRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint="contains(text, '+')",
        valid=f"length({_DIGITS_SQL}) BETWEEN 9 AND 15",
        canonical=_DIGITS_SQL,
    ),
)
TERM_RULE = PiiRule("term", f"[{_TERM_CHARACTER}]++")


def initials(term: Column) -> Column:
    """Generalise a term to its first two characters: ``kowalski`` becomes ``ko*`` and ``90210`` becomes ``90*``.

    This is the default generalisation and needs no taxonomy.
    """
    return concat(substring(term, 1, 2), lit("*"))


@dataclass(frozen=True)
class Policy:
    """Sanitisation settings: which entities to protect and when a term counts as sensitive."""

    # Terms that disclose at least this fraction of an entity's information content are masked.
    max_disclosure: float = 0.9
    # Minimum number of distinct texts in which a term must co-occur with an entity. Exact duplicates count once.
    min_support: int = 3
    # Names or phrases to protect in addition to the identifiers. Their kind is "name".
    protected: Sequence[str] = ()
    # Maps a lowercase term to its generalised form, or null if it has none. Can be used for a taxonomy lookup.
    generalise: Callable[[Column], Column] = initials

    @property
    def kinds(self) -> tuple[PiiRule, ...]:
        names = "|".join(
            map(re.escape, sorted(filter(None, self.protected), key=len, reverse=True))
        )
        pattern = f"(?iu)(?<![{_TERM_CHARACTER}])(?:{names})(?![{_TERM_CHARACTER}])"
        return (
            (
                *IDENTIFIER_RULES,
                PiiRule("name", pattern, f"text RLIKE {literal(pattern)}"),
            )
            if names
            else IDENTIFIER_RULES
        )


def sanitise(docs: DataFrame, policy: Policy | None = None) -> DataFrame:
    """Mask PII and return ``doc_id``, ``spans`` and ``sanitised_text`` for each input row.

    Spans (kind, start, stop, replacement) use code point offsets and are ordered by start, then kind. Spans of
    different identifiers may overlap; terms inside an identifier are omitted. Identifiers are replaced by placeholders
    such as ``[EMAIL]``. A sensitive term is masked in every text that contains it, even if the entity is not mentioned.

    Null and empty texts yield no spans and an empty string. Null and duplicate ids are preserved. Duplicate rows each
    count towards the probabilities and produce the same result. Empty input yields empty output.
    """
    policy = policy or Policy()
    texts = select_texts(docs).withColumn("doc", row_key())
    # Prefilter: a text that matches no rule's hint cannot contain an entity.
    matches_hint = expr(" OR ".join(rule.hint for rule in policy.kinds))
    candidates = materialize(texts.filter(matches_hint))
    spans_sql = ", ".join(
        _find_spans_sql(rule, rank) for rank, rule in enumerate(policy.kinds)
    )
    matches = candidates.selectExpr("doc", f"inline(concat({spans_sql}))")
    matches = materialize(aggregate(matches, matches.columns, copies="count(*)"))

    entity_texts = materialize(
        candidates.drop("doc_id").join(_recurring_entities(matches, policy), "doc")
    )
    sensitive_forms = materialize(
        compute_disclosure_risk(texts, entity_texts, policy).filter(
            col("disclosure") >= policy.max_disclosure
        )
    )
    sensitive_doc_keys = broadcast_if_small(
        materialize(_docs_with_sensitive_terms(texts, sensitive_forms))
    )
    sensitive_texts = materialize(texts.join(sensitive_doc_keys, "doc", "left_semi"))
    term_spans = _find_sensitive_spans(sensitive_texts, sensitive_forms, policy)

    spans = (
        with_columns(matches, replacement="concat('[', upper(kind), ']')")
        .select(*term_spans.columns)
        .union(term_spans)
    )
    preceding_window = "PARTITION BY doc ORDER BY start, rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    spans = with_columns(
        spans, covered=f"coalesce(max(stop) OVER ({preceding_window}), 0)"
    )
    spans_by_doc = aggregate(
        spans.filter(f"kind != '{TERM_RULE.name}' OR stop > covered"),
        ["doc"],
        spans="sort_array(collect_list(struct(start, rank, stop, kind, replacement, covered)))",
        covered="max(stop)",
    )
    replace_span_sql = """span -> IF(span.stop <= span.covered, '',
        concat(substring(text, span.covered + 1, span.start - span.covered), span.replacement))"""
    texts_to_mask = candidates.unionByName(sensitive_texts.filter(~matches_hint))
    clean_texts = texts.filter(~matches_hint).join(
        sensitive_doc_keys, "doc", "left_anti"
    )
    annotated = texts_to_mask.join(spans_by_doc, "doc", "left").unionByName(
        clean_texts, allowMissingColumns=True
    )
    return annotated.withColumn("spans", expr("coalesce(spans, array())")).selectExpr(
        "doc_id",
        "transform(spans, span -> struct(span.kind, span.start, span.stop, span.replacement)) AS spans",
        f"concat_ws('', transform(spans, {replace_span_sql}), substring(text, coalesce(covered, 0) + 1)) AS sanitised_text",
    )


def compute_disclosure_risk(
    texts: DataFrame, entity_texts: DataFrame, policy: Policy
) -> DataFrame:
    """Return each ``form`` (a hashed term or generalised term) with its maximum ``disclosure`` risk across entities."""
    cooccurrences = _explode_term_forms(entity_texts, policy).selectExpr(
        "doc", "form", "inline(entities)"
    )
    pairs = aggregate(
        cooccurrences,
        ["entity", "entity_docs", "form"],
        together="sum(copies)",
        support="count(DISTINCT doc.text_hash)",
    )
    pairs = materialize(pairs.filter(col("support") >= policy.min_support))

    corpus_frequencies = aggregate(
        _explode_term_forms(texts.select("text"), policy), ["form"], docs="count(*)"
    )
    frequencies = corpus_frequencies.join(
        broadcast_if_small(pairs.select("form").distinct()), "form", "left_semi"
    )
    risk_sql = (
        f"1 + try_divide(ln(together / docs), ln({texts.count()}L / entity_docs))"
    )
    return aggregate(
        salted_join(pairs, frequencies, ["form"], "inner"),
        ["form"],
        disclosure=f"max({risk_sql})",
    )


def _find_spans_sql(rule: PiiRule, rank: int) -> str:
    """Build SQL that finds the rule's spans in ``text``. Offsets are cumulative sums of match and gap lengths."""
    pattern = literal(rule.pattern)
    segments = f"""zip_with(split(text, {pattern}), regexp_extract_all(text, {pattern}, 0),
        (gap, value) -> struct(length(gap) + length(value) AS stop, value))"""
    step = "concat(array(struct(path[0].stop + item.stop AS stop, item.value)), path)"
    matches = fold_into_list(
        segments, "array(struct(0 AS stop, string(NULL) AS value))", step
    )
    span = f"""struct(found.stop - length(found.value) AS start, found.stop, {literal(rule.name)} AS kind,
        {rank} AS rank, {rule.canonical} AS value)"""
    valid_matches = (
        f"filter({matches}, found -> found.value IS NOT NULL AND {rule.valid})"
    )
    return f"IF({rule.hint}, transform({valid_matches}, found -> {span}), array())"


def _recurring_entities(matches: DataFrame, policy: Policy) -> DataFrame:
    """Return each document's deduplicated ``entities`` that occur in at least ``min_support`` distinct texts."""
    mentions = matches.selectExpr(
        "xxhash64(kind, value) AS entity", "doc", "copies"
    ).distinct()
    entities = aggregate(
        mentions,
        ["entity"],
        entity_docs="sum(copies)",
        support="count(DISTINCT doc.text_hash)",
    )
    recurring = salted_join(
        mentions,
        entities.filter(col("support") >= policy.min_support),
        ["entity"],
        "inner",
    )
    return aggregate(
        recurring, ["doc"], entities="collect_list(struct(copies, entity, entity_docs))"
    )


def _explode_term_forms(df: DataFrame, policy: Policy) -> DataFrame:
    """Explode the full ``text`` into one row per distinct term or generalised term, hashed as ``form``."""
    tokens = with_columns_evaluated_once(
        df, parts=f"split(lower(text), {literal(f'[^{_TERM_CHARACTER}]++')})"
    )
    terms = with_columns_evaluated_once(
        tokens, terms="array_remove(array_distinct(parts), '')"
    )
    forms = array_union(
        "terms",
        transform("terms", lambda term: coalesce(policy.generalise(term), term)),
    )
    return terms.select(
        *df.drop("text").columns, explode(forms).alias("form")
    ).withColumn("form", xxhash64("form"))


def _join_sensitive_forms(
    df: DataFrame, form: Column, sensitive_forms: DataFrame, how: str
) -> DataFrame:
    keyed = df.withColumn("form", xxhash64(form))
    if sensitive_forms.count() <= MAX_BROADCAST_KEYS:
        return keyed.join(broadcast(sensitive_forms), "form", how)
    return salted_join(keyed, sensitive_forms, ["form"], how)


def _docs_with_sensitive_terms(
    texts: DataFrame, sensitive_forms: DataFrame
) -> DataFrame:
    """Return the ``doc`` keys of texts containing a sensitive term. This is much cheaper than computing offsets."""
    terms = texts.selectExpr(
        "doc",
        f"explode(array_distinct(regexp_extract_all(text, {literal(TERM_RULE.pattern)}, 0)))",
    )
    return (
        _join_sensitive_forms(
            terms.toDF("doc", "term"), lower("term"), sensitive_forms, "inner"
        )
        .select("doc")
        .distinct()
    )


def _find_sensitive_spans(
    texts: DataFrame, sensitive_forms: DataFrame, policy: Policy
) -> DataFrame:
    term_spans = texts.selectExpr(
        "doc", f"inline({_find_spans_sql(TERM_RULE, len(policy.kinds))})"
    )
    generalised = policy.generalise(col("value"))
    sensitive_spans = _join_sensitive_forms(
        term_spans, col("value"), sensitive_forms, "inner"
    ).drop("disclosure")
    scored_spans = _join_sensitive_forms(
        sensitive_spans, generalised, sensitive_forms, "left"
    )
    replacement = coalesce(when(col("disclosure").isNull(), generalised), lit(""))
    return scored_spans.select(
        "doc", "start", "stop", "kind", "rank", replacement.alias("replacement")
    ).distinct()
