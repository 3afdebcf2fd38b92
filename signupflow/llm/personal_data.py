r"""Personal data in texts by weak supervision.

Patterns propose spans. Four labelers vote on each: the strict format, the words just
before it, a gazetteer of known endings and prefixes, and its edges. Expectation
maximisation over the counts of vote combinations estimates how reliable each labeler is,
without any labelled text, and gives every combination a probability. A naive Bayes span
classifier trained on those probabilities decides which further spans count; spans in a
strict format always do.

All of it is DataFrame expressions: a text is matched once, and the model only sees the table
of vote combinations, whose size does not depend on the data.

The patterns use possessive repeats and look-behinds, which match the same spans as the
plain forms in `KINDS` but take linear time and no stack on texts of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signupflow.llm.common import staged

PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
NAME, HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
#: Kind: (quick test of the whole text, pattern, cue words, known endings or prefixes).
KINDS = {
    "email": ("@", rf"(?:(?<!{NAME})|\G){NAME}++@{HOST}++(?:\.{HOST}++)++", "mail|contact|write|reach", r"\.(?:com|org|net|edu|gov|io|info|[A-Za-z]{2})$"),
    "ip": (r"[0-9]\.[0-9]", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\bip\b|address|host|server|login", r"^(?:[1-9]|[1-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3])\."),
    "card": ("[0-9](?:[ -]?[0-9]){15}", "[0-9](?:[ -]?[0-9])++", "card|visa|pay|credit", "^(?:3[47]|4|5[1-5]|2[2-7]|6)"),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", r"phone|call|\btel\b|mobile|fax", r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"),
    "local_phone": (r"[0-9]{3}[ .-][0-9]{4}", r"(?<![0-9+] ?)\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", r"phone|call|\btel\b|mobile|fax", r"^\(?[2-9]"),
    "spelled_email": (r"(?i)[\[(]at[\])]", rf"(?i)(?:(?<!{NAME})|\G){NAME}++ ?[\[(]at[\])] ?{HOST}++(?: ?(?:\.|[\[(]dot[\])]) ?{HOST}++)++", "mail|contact|write|reach", "(?i)(?:com|org|net|edu|gov|io|info)$"),
}
BASE = ("email", "ip", "card", "phone")
LABELERS = ("format", "context", "gazetteer", "edges")
#: Characters before a span that are searched for cue words.
NEAR = 32
ROUNDS = 25

SPANS = "array<struct<kind: string, start: int, end: int, base: boolean, votes: array<int>, size: int>>"


def luhn(digits: Column) -> Column:
    """True if the digits, at most 19, pass the card checksum."""
    number = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (i % 2 + 1))
    return F.aggregate(number, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(F.coalesce(d, F.lit(0)))) % 10 == 0


def strict(kind: str, value: Column) -> Column:
    """The format labeler: whether a matched span has the exact form of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{PART}(?:\.{PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def proposed(text: Column, kind: str) -> Column:
    """Spans of one kind with the labelers' votes (1, 0, or -1 for none).

    The pieces between the matches and the matches themselves add up to the text, which
    gives every match its place in code points.
    """
    test, pattern, cues, known = KINDS[kind]
    match = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.zip_with(match, F.slice(between, 1, F.size(match)), lambda m, b: F.struct(m.alias("m"), b.alias("b")))
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<m: string, start: int, end: int>>").alias("out"))

    def place(s, p):
        start = s["at"] + F.char_length(p["b"])
        end = start + F.char_length(p["m"])
        return F.struct(end.alias("at"), F.array_append(s["out"], F.struct(p["m"].alias("m"), start.alias("start"), end.alias("end"))).alias("out"))

    def span(p):
        good = strict(kind, p["m"])
        before = F.lower(F.substring(text, F.greatest(p["start"] - NEAR, F.lit(0)) + 1, F.least(p["start"], F.lit(NEAR))))
        edges = F.concat(F.substring(text, p["start"], F.when(p["start"] > 0, 1).otherwise(0)), F.lit(" "), F.substring(text, p["end"] + 1, 1))
        votes = F.array(
            good.cast("int"),
            F.when(before.rlike(cues), 1).otherwise(-1),
            p["m"].rlike(known).cast("int"),
            (~edges.rlike("[A-Za-z0-9]")).cast("int"),
        )
        base = good if kind in BASE else F.lit(False)
        size = F.least(F.floor((p["end"] - p["start"]) / 4), F.lit(8)).cast("int")
        return F.struct(F.lit(kind).alias("kind"), p["start"].alias("start"), p["end"].alias("end"), base.alias("base"), votes.alias("votes"), size.alias("size"))

    spans = F.transform(F.aggregate(pairs, state, place, lambda s: s["out"]), span)
    return F.when(text.rlike(test), spans).otherwise(F.array()).cast(SPANS)


def vote_probabilities(votes: DataFrame) -> DataFrame:
    """`votes(votes, n)` with `p`, the probability of personal data, by expectation maximisation.

    Labelers are taken to err independently. The first guess is the share of votes for; each
    round estimates every labeler's rates from the guesses and then the guesses from the
    rates. Runs as one expression over the few vote combinations.
    """

    def rate(labeler: int, weight: str) -> str:
        total = f"aggregate(rows, 0.0D, (s, r) -> s + if(r.votes[{labeler}] {{}}, r.n * {weight}, 0.0D))"
        return f"(({total.format('= 1')} + 1) / ({total.format('>= 0')} + 2))"

    guess, other = "p[r.i]", "(1 - p[r.i])"
    rates = ", ".join(f"struct({rate(i, guess)} AS yes, {rate(i, other)} AS no)" for i in range(len(LABELERS)))
    mean = f"(aggregate(rows, 0.0D, (s, r) -> s + r.n * {guess}) + 1) / (aggregate(rows, 0.0D, (s, r) -> s + r.n) + 2)"
    odds = " + ".join(
        f"CASE r.votes[{i}] WHEN 1 THEN ln(m.rates[{i}].yes / m.rates[{i}].no) WHEN 0 THEN ln((1 - m.rates[{i}].yes) / (1 - m.rates[{i}].no)) ELSE 0.0D END"
        for i in range(len(LABELERS))
    )
    step = f"transform(array(struct(array({rates}) AS rates, {mean} AS mean)), m -> transform(rows, r -> 1 / (1 + exp(-(ln(m.mean / (1 - m.mean)) + {odds})))))[0]"
    first = "transform(rows, r -> (aggregate(filter(r.votes, v -> v >= 0), 0.0D, (s, v) -> s + v) + 0.5D) / (size(filter(r.votes, v -> v >= 0)) + 1))"
    table = votes.groupBy().agg(F.array_sort(F.collect_list(F.struct("votes", F.col("n").cast("double").alias("n")))).alias("rows"))
    table = table.withColumn("rows", F.transform("rows", lambda r, i: F.struct(r["votes"].alias("votes"), r["n"].alias("n"), i.alias("i"))))
    table = table.withColumn("p", F.expr(f"aggregate(sequence(1, {ROUNDS}), {first}, (p, _) -> {step})"))
    return table.select(F.explode(F.arrays_zip("rows", "p")).alias("r")).select("r.rows.votes", "r.rows.n", "r.p")


def accepted_combinations(spans: DataFrame) -> list[str]:
    """Kind, size and votes of the spans that the trained classifier takes for personal data.

    `spans(kind, size, votes)` are all proposed spans. The classifier adds up the log-odds of
    each feature, counted with the estimated probabilities. There are at most a few thousand
    combinations, whatever the data.
    """
    seen = staged(spans.groupBy("kind", "size", "votes").agg(F.count(F.lit(1)).alias("n")), "span_votes")
    soft = vote_probabilities(seen.groupBy("votes").agg(F.sum("n").alias("n"))).select("votes", "p")
    name = F.concat_ws(" ", "kind", F.col("size").cast("string"), F.array_join(F.col("votes").cast("array<string>"), " ")).alias("name")
    parts = F.array(
        F.concat(F.lit("kind "), "kind"),
        F.concat_ws(" ", F.lit("size"), "kind", F.col("size").cast("string")),
        *[F.concat_ws(" ", F.lit(labeler), F.col("votes")[i].cast("string")) for i, labeler in enumerate(LABELERS)],
    )
    rows = staged(seen.join(soft, "votes").select(name, "n", "p", parts.alias("parts")), "span_features")
    yes, no = F.sum(F.col("n") * F.col("p")), F.sum(F.col("n") * (1 - F.col("p")))
    overall = rows.agg(F.log((yes + 1) / (no + 1))).first()[0]
    each = rows.withColumn("part", F.explode("parts"))
    weights = each.groupBy("part").agg((F.log((yes + 1) / (no + 1)) - F.lit(overall)).alias("weight"))
    score = each.join(weights, "part").groupBy("name").agg((F.sum("weight") + F.lit(overall)).alias("score"))
    return sorted(r.name for r in score.where("score > 0").collect())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_email, n_ip, n_card, n_phone, base_spans and spans.

    Spans are "kind:start:end" in code points, end exclusive, ordered by kind as in `KINDS`,
    then by start. base_spans holds the matches in a strict format, spans also those the
    classifier adds, unless they overlap one in a strict format. NULL and empty texts have
    none; repeated rows each get their own result.
    """
    text = F.coalesce("text", F.lit(""))
    found = staged(docs.select("doc_id", F.concat(*[proposed(text, k) for k in KINDS]).alias("found")), "proposed_spans")
    every = found.select(F.explode("found").alias("s")).select("s.kind", "s.size", "s.votes")
    accepted = F.array(*map(F.lit, accepted_combinations(every))).cast("array<string>")

    def name(s):
        return F.concat_ws(" ", s["kind"], s["size"].cast("string"), F.array_join(s["votes"].cast("array<string>"), " "))

    def written(spans):
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))

    base = F.filter("found", lambda s: s["base"])
    found = found.withColumn("base", base)

    def clear(s):
        return ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))

    spans = F.filter("found", lambda s: s["base"] | (F.array_contains(accepted, name(s)) & clear(s)))

    def count(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE), written(F.col("base")).alias("base_spans"), written(spans).alias("spans"))
