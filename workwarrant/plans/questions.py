"""Tag stored questions with an intent, and the site and credential they mention.

Intents are tested in a fixed order (the first rule whose keywords appear
wins), so a narrow question ("compliance training overdue") is not swallowed
by a broad one ("compliance").  Site and credential hints come from the site
and credential tables themselves: every city, site label, site id, credential
name and code is a term; the longest term found in the question wins.  Terms
are a small size-checked broadcast table, so tagging is one pass over the
questions with no shuffle of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workwarrant.functions.columns import first_match
from workwarrant.operators.sizing import broadcast_if_small
from workwarrant.session import saved
from workwarrant.sources.extracts import Extracts

#: Intents with the wording that shows them, the most telling first.
INTENTS = {
    "compliance_overdue": r"\b(training|course|policy|policies)\b.*\b(overdue|late|outstanding)\b|\b(overdue|late|outstanding)\b.*\b(training|course|policy|policies)\b",
    "team_completion": r"\b(team|direct report|manager)s?\b.*\b(complete|finish|progress)|\b(complete|finish|progress)\w*\b.*\b(team|direct report|manager)",
    "blocked": r"\b(blocked|barred|turned away|not (allowed|cleared|permitted))\b",
    "supervision": r"\b(first[- ]time|never (done|worked)|mentor|supervis\w+)\b",
    "transfers": r"\b(transfer|reassign|relocat)",
    "renewals": r"\b(renew|expir|laps|run(s|ning)? out)",
    "thin_cover": r"\b(thin|backup|too few|only one|cover|coverage)\b",
    "opportunity": r"\bwho (can|could|should|might)\b|\b(certify|qualify|train)\b.*\bnext\b",
    "audit_ready": r"\b(audit|inspect|complian)",
    "development": r"\b(elective|learn|skill|career)",
}
#: A capitalised name after a word for someone's file, or in the possessive before one.
PERSON = r"\b(?:record|file|card)s? (?:of|for) (\p{Lu}\p{L}+(?: \p{Lu}\p{L}+)*)|(\p{Lu}\p{L}+(?: \p{Lu}\p{L}+)*)['’]s (?:record|file|card)"


def hint_terms(x: Extracts) -> DataFrame:
    """(term, kind, id): lower-cased site cities, labels, ids and credential names, codes."""
    site = x.site
    sites = (
        site.select(F.lower("city").alias("term"), "site_id")
        .unionByName(site.select(F.lower("label").alias("term"), "site_id"))
        .unionByName(site.select(F.lower("site_id").alias("term"), "site_id"))
        .select("term", F.lit("site").alias("kind"), F.col("site_id").alias("id"))
    )
    quals = (
        x.qualification.select(F.lower("name").alias("term"), "qualification_id")
        .unionByName(x.qualification.select(F.lower("qualification_id").alias("term"), "qualification_id"))
        .select("term", F.lit("credential").alias("kind"), F.col("qualification_id").alias("id"))
    )
    terms = sites.unionByName(quals).filter(F.col("term").isNotNull() & (F.length("term") >= 3)).distinct()
    return broadcast_if_small(terms, max_rows=100_000)


def tag_questions(x: Extracts, questions: DataFrame, text_col: str = "question") -> DataFrame:
    """Add intent, site_id, qualification_id and person_hint to each question row."""
    q = questions.withColumn("_t", F.lower(F.trim(F.col(text_col))))
    terms = hint_terms(x)
    hits = q.select("_t").distinct().join(terms, F.col("_t").contains(F.col("term")))
    best = hits.groupBy("_t").agg(
        F.max(F.when(F.col("kind") == "site", F.struct(F.length("term"), "term", "id"))).alias("_site"),
        F.max(F.when(F.col("kind") == "credential", F.struct(F.length("term"), "term", "id"))).alias("_cred"),
    )
    tagged = q.join(best, "_t", "left")
    text = F.col("_t")
    raw = F.col(text_col)
    person = F.coalesce(
        F.nullif(F.regexp_extract(raw, PERSON, 1), F.lit("")),
        F.nullif(F.regexp_extract(raw, PERSON, 2), F.lit("")),
    )
    site_id = F.col("_site.id")
    cred_id = F.col("_cred.id")
    intent = first_match(
        [(text.rlike(wording), F.lit(name)) for name, wording in INTENTS.items()]
        + [
            (person.isNotNull(), F.lit("person_record")),
            (site_id.isNotNull(), F.lit("audit_ready")),
            (cred_id.isNotNull(), F.lit("opportunity")),
        ],
        F.lit("unmatched"),
    )
    return tagged.select(
        *questions.columns,
        intent.alias("intent"),
        site_id.alias("site_id"),
        cred_id.alias("qualification_id"),
        person.alias("person_hint"),
    )


RUN = r"[\p{L}\p{N}]+"


def plain(text: Column) -> Column:
    """Small letters, and one space for any white space."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def words(text: Column) -> Column:
    """The runs of letters and digits of a text."""
    return F.regexp_extract_all(text, F.lit(RUN), F.lit(0))


def names_in_questions(questions: DataFrame, names: DataFrame) -> DataFrame:
    """``question_id`` and each ``name`` that stands in it as a whole, once.

    ``names`` has distinct plain names.  Every run of words in a question that is no longer than the longest
    name is looked up among the names' words; only what is found is compared letter by letter.
    """
    listed = names.select("name", F.array_join(words(F.col("name")), " ").alias("key"), F.size(words(F.col("name"))).alias("n")).filter("n > 0")
    longest = listed.agg(F.max("n")).first()[0] or 1
    text = questions.select("question_id", plain(F.col("question")).alias("text")).withColumn("words", words(F.col("text")))
    starts = F.sequence(F.lit(1), F.size("words"))
    part = lambda i, n: F.array_join(F.slice("words", i, n), " ")
    spans = F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(*[part(i, F.lit(n)) for n in range(1, longest + 1)]))))
    hits = text.filter(F.size("words") > 0).select("question_id", "text", F.explode(spans).alias("key")).join(listed, "key")
    edge = "[^\\p{L}\\p{N}]"
    whole = F.concat(F.lit(f"(^|{edge})\\Q"), F.replace("name", F.lit("\\E"), F.lit("")), F.lit(f"\\E($|{edge})"))
    return hits.filter(F.rlike("text", whole)).select("question_id", "name").distinct()


def question_person_link(x: Extracts, questions: DataFrame) -> DataFrame:
    """Whom each question names: how many people, and the one meant, if that is clear.

    Among several people of that name, the only one at the asker's own location is meant.  People are
    counted per name and location before they meet the questions, so common names cost no more than rare ones.
    """
    people = x.people.filter("name is not null").select(plain(F.col("name")).alias("name"), F.col("locationname").alias("location"), "id")
    count = lambda *keys: people.groupBy(*keys).agg(F.count("*").alias("n"), F.min("id").alias("one"))
    asked = questions.select("question_id", "asked_by")
    askers = asked.join(x.people.select(F.col("id").alias("asked_by"), F.col("locationname").alias("location")), "asked_by")
    found = saved(names_in_questions(questions, people.select("name").distinct()))
    named = found.join(count("name"), "name").groupBy("question_id").agg(F.sum("n").alias("people_named"), F.min("one").alias("only"))
    near = found.join(askers, "question_id").join(count("name", "location"), ["name", "location"])
    near = near.groupBy("question_id").agg(F.sum("n").alias("near"), F.min("one").alias("neighbour"))
    meant = F.when(F.col("people_named") == 1, F.col("only")).when(F.col("near") == 1, F.col("neighbour"))
    rows = asked.join(named, "question_id").join(near, "question_id", "left")
    return rows.select("question_id", "asked_by", "people_named", meant.alias("employee_id"))


def question_intent_tag(x: Extracts) -> DataFrame:
    """Every stored question with its intent, the site and credential it mentions, and the person it asks for."""
    questions = x.raw("stored_question")
    people = question_person_link(x, questions).drop("asked_by")
    return tag_questions(x, questions).join(people, "question_id", "left")
