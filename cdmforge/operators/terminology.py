"""Terminology operators: diagnosis crosswalks, source and standard concepts, and graph closures.

All inputs here are vocabulary-sized (diagnoses, concepts, relationships), not fact-sized. The jobs
resolve codes to concepts on these small tables first and attach the result to fact rows with one
broadcast join per code, so the hot diagnosis that holds a tenth of all rows costs no skewed shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmforge import config
from cdmforge.functions.columns import code_label, strip_literal
from cdmforge.operators.lookups import broadcast_if_small
from cdmforge.session import store


def _valid(c: str = "invalid_reason"):
    """NULL or blank invalid_reason marks a concept as valid."""
    return F.coalesce(F.trim(F.col(c)), F.lit("")) == ""


def valid_concepts(concept: DataFrame) -> DataFrame:
    """Concepts whose invalid_reason is NULL, empty or blank."""
    return concept.where(_valid())


def dx_icd_crosswalk(diagnosis: DataFrame) -> DataFrame:
    """Each diagnosis paired with every combination of its ICD-10 and ICD-9 codes.

    An empty or NULL code list contributes one NULL, so a diagnosis without codes keeps one row.
    Codes are copied as given; a code listed twice gives one pair.
    """
    return (
        diagnosis.select(
            "dx_id",
            "dx_name",
            F.explode_outer(F.array_distinct("icd10_codes")).alias("icd10_code"),
            "icd9_codes",
        )
        .select("dx_id", "dx_name", "icd10_code", F.explode_outer(F.array_distinct("icd9_codes")).alias("icd9_code"))
    )


def snomed_entries(diagnosis: DataFrame) -> DataFrame:
    """Qualifying external-map entries of each diagnosis: entity 'EDG', item 0.10, prefix removed."""
    item = F.lit(Decimal(config.SNOMED_MAP_ITEM)).cast("decimal(12,2)")
    entries = F.filter("snomed_maps", lambda m: (m["entity_ini"] == config.SNOMED_MAP_ENTITY) & (m["entity_item"] == item))
    return diagnosis.select("dx_id", F.explode(entries).alias("_m")).select(
        "dx_id",
        strip_literal(F.col("_m.snomed_code"), config.SNOMED_CODE_PREFIX).alias("snomed_code"),
        F.col("_m.snomed_name").alias("snomed_name"),
    )


def dx_snomed_crosswalk(diagnosis: DataFrame) -> DataFrame:
    """The ICD crosswalk times each qualifying SNOMED entry; diagnoses without one drop."""
    xw = dx_icd_crosswalk(diagnosis)
    return xw.join(snomed_entries(diagnosis), "dx_id", "inner").select(
        "dx_id", "dx_name", "icd10_code", "icd9_code", "snomed_code", "snomed_name"
    ).distinct()


def source_concepts(
    concept: DataFrame,
    vocabularies: Sequence[str] = config.ICD_VOCABULARIES,
    domain: str = config.CONDITION_DOMAIN,
    strip_quotes: bool = True,
) -> DataFrame:
    """Valid concepts of one domain in the given vocabularies; standard or not."""
    name = strip_literal("concept_name", '"') if strip_quotes else F.col("concept_name")
    return concept.where(
        F.col("vocabulary_id").isin(list(vocabularies)) & (F.col("domain_id") == domain) & _valid()
    ).select("concept_id", "concept_code", name.alias("concept_name"), "vocabulary_id")


def standard_targets(concept: DataFrame, domain: str) -> DataFrame:
    """Valid standard concepts of a domain."""
    return concept.where(
        (F.col("standard_concept") == config.STANDARD_FLAG) & _valid() & (F.col("domain_id") == domain)
    ).select(F.col("concept_id").alias("standard_concept_id"))


def maps_to_edges(relationship: DataFrame) -> DataFrame:
    """Distinct 'Maps to' edges."""
    return (
        relationship.where(F.col("relationship_id") == config.MAPS_TO)
        .select(F.col("concept_id_1").alias("_from"), F.col("concept_id_2").alias("_to"))
        .distinct()
    )


def standard_concept_map(
    concept: DataFrame,
    relationship: DataFrame,
    domain: str = config.CONDITION_DOMAIN,
    vocabularies: Sequence[str] = config.ICD_VOCABULARIES,
    strip_quotes: bool = True,
) -> DataFrame:
    """One 'Maps to' hop from each source concept to valid standard concepts of the same domain.

    Columns: source_concept_id, source_code, source_name, vocabulary_id, standard_concept_id.
    A source may have several targets; targets missing from ``concept`` give no row.
    """
    src = source_concepts(concept, vocabularies, domain, strip_quotes)
    return (
        src.join(maps_to_edges(relationship), F.col("concept_id") == F.col("_from"), "inner")
        .join(standard_targets(concept, domain), F.col("_to") == F.col("standard_concept_id"), "inner")
        .select(
            F.col("concept_id").alias("source_concept_id"),
            F.col("concept_code").alias("source_code"),
            F.col("concept_name").alias("source_name"),
            "vocabulary_id",
            "standard_concept_id",
        )
        .distinct()
    )


def code_concepts(
    concept: DataFrame,
    relationship: DataFrame,
    domain: str,
    vocabularies: Sequence[str] = config.ICD_VOCABULARIES,
    strip_quotes: bool = True,
    fold_case: bool = False,
) -> DataFrame:
    """Lookup from a code's text to its mapped source concepts: one row per source and standard concept.

    Columns: ``code_key`` (the concept code, upper-cased when ``fold_case``), source_concept_id,
    source_code, label (``code:name`` cut to 50), vocabulary_id, standard_concept_id.
    Join it on :func:`code_key` of the fact side's code.
    """
    smap = standard_concept_map(concept, relationship, domain, vocabularies, strip_quotes)
    key = F.upper(F.rtrim("source_code")) if fold_case else F.col("source_code")
    return smap.select(
        key.alias("code_key"),
        "source_concept_id",
        "source_code",
        code_label("source_code", "source_name").alias("label"),
        "vocabulary_id",
        "standard_concept_id",
    )


def code_key(code, fold_case: bool = False):
    """The fact side's join key for :func:`code_concepts`: trailing spaces dropped, case kept unless folded."""
    c = F.col(code) if isinstance(code, str) else code
    return F.upper(F.rtrim(c)) if fold_case else F.rtrim(c)


def diagnosis_codes(diagnosis: DataFrame) -> DataFrame:
    """``dx_id, system`` ('icd10' or 'icd9') ``, code_key`` of every ICD code of every diagnosis."""
    lists = [("icd10", "icd10_codes"), ("icd9", "icd9_codes")]
    parts = [
        diagnosis.select("dx_id", F.lit(system).alias("system"), F.explode(codes).alias("code")) for system, codes in lists
    ]
    return parts[0].union(parts[1]).select("dx_id", "system", code_key("code").alias("code_key")).distinct()


def name_words(name):
    """The distinct words of a name in lower case: runs of letters, combining marks and digits."""
    return F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)))


def suggest_standard_concepts(diagnosis: DataFrame, concept: DataFrame, relationship: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` standard concepts named most like each diagnosis that has no standard concept.

    Similarity is the share of words that both names have among those that either has; names without a common
    word are never suggested. Names meet on their words. Those with the same words are compared once, and only
    the ``k`` lowest concept ids of the same words can be among the suggestions.
    """
    domains = [config.CONDITION_DOMAIN, config.OBSERVATION_DOMAIN]
    mapped = reduce(DataFrame.union, [standard_concept_map(concept, relationship, d).select("source_code") for d in domains])
    known = diagnosis_codes(diagnosis).join(mapped, F.col("code_key") == F.col("source_code"), "left_semi")
    words = lambda name: F.array_sort(name_words(F.col(name)))
    open_ = diagnosis.where(F.col("dx_name").isNotNull()).join(known, "dx_id", "left_anti").select("dx_id", "dx_name", words("dx_name").alias("words"))
    targets = reduce(DataFrame.union, [standard_targets(concept, d) for d in domains])
    names = concept.join(targets, F.col("concept_id") == F.col("standard_concept_id"), "left_semi")
    names = names.select("concept_id", "concept_name", words("concept_name").alias("concept_words"))
    same = Window.partitionBy("concept_words").orderBy("concept_id")
    names = store(names.withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k).drop("_n"), "concept-names")

    asked = open_.select("words").distinct().select("words", F.explode("words").alias("word"))
    offered = names.select("concept_words").distinct().select("concept_words", F.explode("concept_words").alias("word"))
    common = asked.join(offered, "word").groupBy("words", "concept_words").agg(F.count(F.lit(1)).alias("both"))
    either = F.size("words") + F.size("concept_words") - F.col("both")
    near = common.select("words", "concept_words", (F.col("both") / either).alias("similarity"))
    best = Window.partitionBy("words").orderBy(F.desc("similarity"), "concept_id")
    ranked = near.join(names, "concept_words").withColumn("suggestion_rank", F.row_number().over(best))
    return open_.join(ranked.where(F.col("suggestion_rank") <= k), "words").select(
        "dx_id", "dx_name", "suggestion_rank", "concept_id", "concept_name", "similarity"
    )


def _frontier_step(df: DataFrame, label: str) -> DataFrame:
    """Cut the lineage of one round's result: write it once to the shared folder and read it back."""
    return store(df, f"closure-{label}")


def concept_ancestors(relationship: DataFrame) -> DataFrame:
    """Transitive closure of 'Is a' (child to parent): every ancestor of a concept with the fewest hops.

    Semi-naive breadth-first expansion: each round extends only the pairs found in the previous round
    by one edge and keeps the pairs not seen before, so every pair is found first at its shortest
    distance. Each round's new pairs are written once to the shared folder, and the pairs found so far
    are the union of those rounds, so no round rewrites earlier ones. Rounds stop when nothing new
    appears, after at most as many rounds as the longest shortest path; there is no depth cap.
    """
    edges = (
        relationship.where(F.col("relationship_id") == config.IS_A)
        .select(F.col("concept_id_1").alias("child"), F.col("concept_id_2").alias("parent"))
        .distinct()
    )
    edges = _frontier_step(edges, "edges")
    probe = broadcast_if_small(edges)
    frontier = _frontier_step(
        edges.select(
            F.col("child").alias("descendant_concept_id"),
            F.col("parent").alias("ancestor_concept_id"),
            F.lit(1).alias("min_levels"),
        ),
        "ancestors",
    )
    rounds = [frontier]
    level = 1
    while True:
        level += 1
        found = reduce(DataFrame.unionByName, rounds)
        step = (
            frontier.join(probe, F.col("ancestor_concept_id") == F.col("child"), "inner")
            .select("descendant_concept_id", F.col("parent").alias("ancestor_concept_id"))
            .distinct()
        )
        new = step.join(
            found.select("descendant_concept_id", "ancestor_concept_id"),
            ["descendant_concept_id", "ancestor_concept_id"],
            "left_anti",
        ).withColumn("min_levels", F.lit(level))
        new = _frontier_step(new, "ancestors")
        if new.isEmpty():
            break
        rounds.append(new)
        frontier = new
    return reduce(DataFrame.unionByName, rounds).select(
        F.col("descendant_concept_id").cast("int"),
        F.col("ancestor_concept_id").cast("int"),
        F.col("min_levels").cast("int"),
    )


def maps_to_closure(
    concept: DataFrame,
    relationship: DataFrame,
    domain: str = config.CONDITION_DOMAIN,
    vocabularies: Sequence[str] = config.ICD_VOCABULARIES,
) -> DataFrame:
    """Follow 'Maps to' edges (self loops skipped) from each source concept until a valid standard
    concept of the domain is reached, and stop there. One row per source and reached standard concept,
    with the fewest hops. Sources that reach none give no row.

    Each node is visited once per source, at its fewest hops, so the rounds end when no source has an
    unvisited node left; there is no depth cap. Each round's newly visited nodes are written once to the
    shared folder and the visited set is the union of the rounds.
    """
    src = source_concepts(concept, vocabularies, domain, strip_quotes=False).select(
        F.col("concept_id").alias("source_concept_id")
    )
    edges = maps_to_edges(relationship).where(F.col("_from") != F.col("_to"))
    edges = broadcast_if_small(_frontier_step(edges, "edges"))
    targets = broadcast_if_small(standard_targets(concept, domain))
    frontier = _frontier_step(
        src.select("source_concept_id", F.col("source_concept_id").alias("node"), F.lit(0).alias("hops")), "visited"
    )
    visited = [frontier]
    reached = []
    hops = 0
    while True:
        hops += 1
        seen = reduce(DataFrame.unionByName, visited).select("source_concept_id", "node")
        step = (
            frontier.join(edges, F.col("node") == F.col("_from"), "inner")
            .select("source_concept_id", F.col("_to").alias("node"))
            .distinct()
            .join(seen, ["source_concept_id", "node"], "left_anti")
            .withColumn("hops", F.lit(hops))
        )
        step = _frontier_step(step, "visited")
        if step.isEmpty():
            break
        visited.append(step)
        reached.append(step.join(targets, F.col("node") == F.col("standard_concept_id"), "left_semi"))
        # Standard concepts end a path; only the others are expanded further.
        frontier = step.join(targets, F.col("node") == F.col("standard_concept_id"), "left_anti")
    if not reached:
        return concept.sparkSession.createDataFrame([], "source_concept_id int, standard_concept_id int, hops int")
    return reduce(DataFrame.unionByName, reached).select(
        F.col("source_concept_id").cast("int"),
        F.col("node").cast("int").alias("standard_concept_id"),
        F.col("hops").cast("int"),
    )
