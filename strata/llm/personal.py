"""Personal data in texts: exact patterns, and further spans learned by weak supervision."""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.materialize import materialize

#: The order of kinds among spans that start at the same place.
KINDS = ["email", "ip", "card", "phone", "secret"]

# Possessive quantifiers, and a start only where a run of such characters begins or the last
# match ended, keep the search linear on very long runs without changing any match.
NAME = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{NAME}]))[{NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a kind to be looked for.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)"

#: Looser patterns whose matches may be personal data, and what a text must contain for them.
CANDIDATES = {
    "email": (r"[A-Za-z0-9._-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++", r"[\[(]at[\])]"),
    "phone": (r"(?<![0-9])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-][0-9]{2,8}){1,4}(?![0-9])", r"[0-9][ ./)-]++[0-9]"),
    "secret": (r"(?:[Pp]assword|[Tt]oken|[Ss]ecret|[Aa]pi_?[Kk]ey) ?[=:] ?[\"']?[A-Za-z0-9_/+-]{8,}+", "[=:]"),
}
#: The labelers. Each votes for a candidate if its text, or the text before it, has the pattern.
REGEX = {
    "email": r"^[A-Za-z0-9._-]+ ?\S?at\S? ?[A-Za-z0-9-]+.*[a-z]{2,}$",
    "phone": r"^(?:\([0-9]{3}\)|[0-9]{3})[ .-][0-9]{3}[ .-][0-9]{4}$",
    "secret": r"(?=[A-Za-z0-9_/+-]*[0-9])(?=[A-Za-z0-9_/+-]*[A-Za-z])[A-Za-z0-9_/+-]{16,}$",
}
#: Endings of internet names, dialling prefixes, and names and beginnings of keys that services hand out.
ENDINGS = (
    "com org net edu gov mil int info biz name io ai app dev cloud online shop site tech xyz eu "
    "ar at au be bg br ca ch cl cn co cz de dk ee es fi fr gr hk hr hu id ie il in is it jp kr lt lu lv "
    "mx my nl no nz pe ph pl pt ro rs ru se sg si sk th tr tw ua uk us uy ve vn za"
).split()
PREFIXES = "00 01 02 03 04 05 06 07 08 09 800 833 844 855 866 877 888 900".split()
KEY_NAMES = "password passwd token secret api_key apikey".split()
KEY_BEGINNINGS = "sk_ sk- pk_ rk_ ghp_ gho_ ghs_ glpat- xoxb- xoxp- AKIA ASIA AIza ya29 eyJ npm_ hf_ SG".split()
GAZETTEER = {
    "email": rf"(?i)(?<![a-z])(?:{'|'.join(ENDINGS)})$",
    "phone": rf"^\(?(?:{'|'.join(PREFIXES)})",
    "secret": rf"^(?i:{'|'.join(KEY_NAMES)})|[=:\"' ](?:{'|'.join(KEY_BEGINNINGS)})",
}
CONTEXT = {
    "email": r"(?i)\b(?:mail|e-mail|email|contact|write|correo|courriel)\b",
    "phone": r"(?i)\b(?:tel|telephone|phone|call|fax|mobile|telefon|teléfono|téléphone)\b",
    "secret": r"(?i)\b(?:login|user|auth|credentials?|key|config|export)\b",
}
CONTEXT_CHARS = 40
BLOCK = 64


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The int that ``step`` makes of the one before it (first: ``start``) and an item, for each item.

    An array that grows by one item is copied each time. So results are gathered for ``BLOCK`` items
    at a time, which keeps the work nearly linear in their number.
    """

    def one(done: Column, item: Column) -> Column:
        return _let(step(done.last, item), lambda v: F.struct(v.alias("last"), F.array_append(done.all, v).alias("all")))

    def block(done: Column, own: Column) -> Column:
        first = F.struct(done.last.alias("last"), F.array().cast("array<int>").alias("all"))
        more = F.aggregate(own, first, one)
        return _let(more, lambda m: F.struct(m.last.alias("last"), F.array_append(done.all, m.all).alias("all")))

    def blocks(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda at: F.slice(whole, at, F.lit(BLOCK)))

    none = F.struct(start.cast("int").alias("last"), F.array().cast("array<array<int>>").alias("all"))
    return F.aggregate(_let(items, blocks), none, block, lambda done: F.flatten(done.all))


def matches(text: Column, pattern: str, sign: str) -> Column:
    """``start``, ``end`` (code points, end exclusive), ``text`` and ``before`` of the pattern's matches from the left.

    The text between the matches tells where each one lies; ``before`` is the last of it.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(F.split(text, pattern, -1), found, lambda gap, own: F.struct(
        (F.length(gap) + F.coalesce(F.length(own), F.lit(0))).alias("size"), own.alias("text"), F.substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS).alias("before")
    ))

    def placed(all_parts: Column) -> Column:
        ends = running(all_parts, F.lit(0), lambda at, part: at + part.size)
        return F.zip_with(all_parts, ends, lambda part, end: F.struct(
            (end - F.length(part.text)).alias("start"), end.alias("end"), part.text.alias("text"), part.before.alias("before")
        ))

    none = F.array().cast("array<struct<start:int,end:int,text:string,before:string>>")
    return F.when(text.rlike(sign), F.filter(_let(parts, placed), lambda m: m.text.isNotNull())).otherwise(none)


def apart(loose: Column, base: Column) -> Column:
    """The ``loose`` spans that overlap none of ``base``.

    In the order of their starts, a span is free if those of ``base`` before it end and those after it
    start beyond it.
    """
    marks = F.concat(
        F.transform(base, lambda b: F.struct(b.start.alias("start"), b.end.alias("end"), F.lit(-1).alias("place"))),
        F.transform(loose, lambda c, i: F.struct(c.start.alias("start"), c.end.alias("end"), i.alias("place"))),
    )

    def free(spans: Column) -> Column:
        ended = running(spans, F.lit(0), lambda at, s: F.when(s.place < 0, F.greatest(at, s.end)).otherwise(at))
        far = F.lit(2**31 - 1)
        begun = F.reverse(running(F.reverse(spans), far, lambda at, s: F.when(s.place < 0, s.start).otherwise(at)))
        both = F.arrays_zip(spans.alias("span"), ended.alias("ended"), begun.alias("begun"))
        kept = F.filter(both, lambda x: (x.span.place >= 0) & (x.ended <= x.span.start) & (x.begun >= x.span.end))
        return F.transform(kept, lambda x: F.get(loose, x.span.place))

    return F.when((F.size(base) == 0) | (F.size(loose) == 0), loose).otherwise(_let(F.sort_array(marks), free))


def _holds(kind: str, found: Column) -> Column:
    """Whether a match of the pattern is of its kind."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _span(found: Column, kind: str, *more: Column) -> Column:
    return F.struct(found.start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), found.end.alias("end"), *more)


def _cell(found: Column, kind: str) -> Column:
    """A candidate's kind, the labelers' votes and the features of its text, as one string."""
    votes = [found.text.rlike(REGEX[kind]), found.text.rlike(GAZETTEER[kind]), found.before.rlike(CONTEXT[kind])]
    digits = F.length(F.regexp_replace(found.text, "[^0-9]", ""))
    features = [F.least(F.length(found.text) / 8, F.lit(5)).cast("int"), (digits * 4 / F.length(found.text)).cast("int")]
    return F.concat_ws("|", F.lit(kind), *[v.cast("int").cast("string") for v in votes], *[f.cast("string") for f in features])


def fit_classifier(cells: dict[str, int], rounds: int = 50) -> set[str]:
    """The cells whose candidates are personal data. ``cells`` has the number of candidates in each.

    Expectation-maximisation estimates, for each kind, how often each labeler votes for true
    and for false candidates, and so how probable each cell's candidates are true. With these
    as weights, a naive Bayes classifier is trained on the votes and the span's features; it
    decides. The priors say that labelers are right more often than not.
    """
    accepted = set()
    rows = [(*c.split("|"), n, c) for c, n in cells.items()]
    for kind in {r[0] for r in rows}:
        own = [(r[1:4], r[1:6], r[6], r[7]) for r in rows if r[0] == kind]
        share, rates = 0.5, [(0.7, 0.3)] * 3
        for _ in range(rounds):
            true = {}
            for votes in product("01", repeat=3):
                odds = math.log(share / (1 - share))
                for v, (hit, miss) in zip(votes, rates):
                    odds += math.log(hit / miss) if v == "1" else math.log((1 - hit) / (1 - miss))
                true[votes] = 1 / (1 + math.exp(-odds))
            total = sum(n for _, _, n, _ in own)
            yes = sum(true[v] * n for v, _, n, _ in own)
            share = (yes + 1) / (total + 2)
            rates = [
                (
                    (sum(true[v] * n for v, _, n, _ in own if v[i] == "1") + 7) / (yes + 10),
                    (sum((1 - true[v]) * n for v, _, n, _ in own if v[i] == "1") + 3) / (total - yes + 10),
                )
                for i in range(3)
            ]
        seen: dict[tuple[int, str], list[float]] = {}
        for votes, features, n, _ in own:
            for place in enumerate(features):
                weights = seen.setdefault(place, [0.5, 0.5])
                weights[0] += true[votes] * n
                weights[1] += (1 - true[votes]) * n
        for _, features, _, cell in own:
            odds = math.log(share / (1 - share))
            for place in enumerate(features):
                odds += math.log(seen[place][0] / (yes + 1)) - math.log(seen[place][1] / (total - yes + 1))
            if odds > 0:
                accepted.add(cell)
    return accepted


def personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``base`` and ``learned``: arrays of spans (``start``, ``kind``, ``end``) in each text.

    ``base`` has e-mail addresses, IP addresses, card numbers and international phone numbers
    by exact patterns: from the left, without overlaps within a kind. Spans of looser patterns
    that overlap none of these are candidates. A pattern, a gazetteer and a context labeler
    vote on each; the classifier that ``fit_classifier`` trains on all candidates' votes picks
    the learned ones. ``kind`` is a place in ``KINDS``.

    A null text has no spans. Each row gives a row, repeated ones and null ids too.
    """
    text = F.col("text")

    def exact(kind: str) -> Column:
        found = F.filter(matches(text, PATTERNS[kind], SIGNS[kind]), lambda m: _holds(kind, m.text))
        return F.transform(found, lambda m: _span(m, kind))

    def candidates(kind: str) -> Column:
        return F.transform(matches(text, *CANDIDATES[kind]), lambda m: _span(m, kind, _cell(m, kind).alias("cell")))

    base, loose = map(exact, PATTERNS), map(candidates, CANDIDATES)
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = rows.select("id", F.concat(*base).alias("base"), F.concat(*loose).alias("loose"))
    found = materialize(found.select("id", "base", apart(F.col("loose"), F.col("base")).alias("loose")))
    cells = found.select(F.explode("loose.cell").alias("cell")).groupBy("cell").count().collect()
    accepted = F.array(*[F.lit(c) for c in sorted(fit_classifier({r["cell"]: r["count"] for r in cells}))]).cast("array<string>")
    learned = F.filter("loose", lambda c: F.array_contains(accepted, c.cell))
    plain = F.transform(learned, lambda c: F.struct(c.start.alias("start"), c.kind.alias("kind"), c.end.alias("end")))
    return found.select("id", F.sort_array("base").alias("base"), F.sort_array(plain).alias("learned"))


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ",")


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Counts of each kind, a digest of the spans by exact patterns, and all spans of each document with their number."""
    counts = [F.expr(f"size(filter(base, s -> s.kind = {KINDS.index(k)}))").cast("bigint").alias(f"n_{k}") for k in PATTERNS]
    return personal_data(documents).select(
        F.col("id").alias("doc_id"),
        *counts,
        F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.sort_array(F.concat("base", "learned"))).alias("spans"),
        (F.size("base") + F.size("learned")).cast("bigint").alias("n_spans"),
    )
