"""Duplicate customers: match counts, candidate pairs, identity clusters, recall.

Two records match when they share a non-NULL email, a non-NULL phone, or an
equal non-NULL name and surname, under different customer ids.  Values compare
exactly (case, blanks and Unicode form matter).

No job here joins customers to themselves on an OR condition: that is a
nested-loop join.  Match counts come from group counts per key combination
(inclusion-exclusion), and identities from connected components over a
bipartite graph of ids and key values, whose edge count is linear in the rows.
Only ``duplicate_candidate_pairs`` lists pairs, because the pairs are its
output; it builds them from three equi-joins on one key each.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import written
from basketry.sources.raw import read_delivered

KEYS = {
    "email": ["email"],
    "phone": ["mobile_phone_number"],
    "name": ["name", "surname"],
}


def _present(cols: list[str]):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def match_counts(customers: DataFrame) -> DataFrame:
    """Per distinct (customer_id, email, phone, name, surname, source_id) row
    shape: ``copies`` (rows of that shape) and ``matches`` (rows of *other*
    ids that match one such row).

    With n(S) the number of rows sharing every key of the set S with the row
    (0 if one of them is NULL) minus those under the same id, inclusion-
    exclusion over the three keys gives the rows matching on at least one.
    Each n(S) is a grouped count joined back, so a key held by a third of all
    rows is partially aggregated before the shuffle and its join partition is
    split by AQE.
    """
    shape = ["customer_id", "email", "mobile_phone_number", "name", "surname", "source_id"]
    rows = customers.groupBy(*shape).agg(F.count(F.lit(1)).alias("copies"))
    kinds = list(KEYS)
    terms = []
    out = rows
    for size in (1, 2, 3):
        for combo in combinations(kinds, size):
            cols = [c for k in combo for c in KEYS[k]]
            tag = "_".join(combo)
            present = rows.where(_present(cols))
            all_ids = present.groupBy(*cols).agg(F.sum("copies").alias(f"all_{tag}"))
            same_id = present.groupBy("customer_id", *cols).agg(F.sum("copies").alias(f"own_{tag}"))
            out = out.join(all_ids, cols, "left").join(same_id, ["customer_id", *cols], "left")
            sign = 1 if size % 2 == 1 else -1
            terms.append(sign * (F.coalesce(F.col(f"all_{tag}"), F.lit(0))
                                 - F.coalesce(F.col(f"own_{tag}"), F.lit(0))))
    matches = reduce(lambda a, b: a + b, terms)
    return out.select(*shape, "copies", matches.cast("bigint").alias("matches"))


def duplicate_customers(customers: DataFrame, k: int = 100) -> DataFrame:
    """Groups of records (by name, surname, email, phone) ranked by matches.

    ``num_records`` counts matching ordered row pairs (a, b) with a in the
    group, so m identical rows under different ids give m(m-1).  The id and
    channel lists repeat a's id once per match, sorted by id; they are built
    only for the k groups reported.
    """
    group = ["name", "surname", "email", "mobile_phone_number"]
    counted = match_counts(customers).where(F.col("matches") > 0)
    ranked = (
        counted.groupBy(*group)
        .agg(F.sum(F.col("matches") * F.col("copies")).cast("bigint").alias("num_records"))
        .where(F.col("num_records") > 1)
        .orderBy(F.desc("num_records"), *[F.asc_nulls_last(c) for c in group])
        .limit(k)
    )
    cond = reduce(lambda a, b: a & b,
                  [ranked[c].eqNullSafe(counted[c]) for c in group])
    members = (
        ranked.join(counted, cond)
        .select(*[ranked[c] for c in group], "num_records", "customer_id", "source_id",
                (F.col("matches") * F.col("copies")).cast("int").alias("reps"))
        .groupBy(*group, "num_records")
        .agg(F.array_sort(F.collect_list(F.struct("customer_id", "source_id", "reps"))).alias("members"))
    )
    return (
        members.select(
            *group, "num_records",
            F.array_join(F.flatten(F.transform(
                "members", lambda m: F.array_repeat(m["customer_id"], m["reps"]))), ", ")
            .alias("customer_ids"),
            F.nullif(F.array_join(F.flatten(F.transform(
                "members", lambda m: F.array_repeat(m["source_id"].cast("string"), m["reps"]))), ", "),
                F.lit("")).alias("source_channels"))
        .orderBy(F.desc("num_records"), *[F.asc_nulls_last(c) for c in group])
    )


DUPLICATE_CUSTOMERS_SQL = """
WITH m AS (
  SELECT a.customer_id, a.name, a.surname, a.email, a.mobile_phone_number, a.source_id
  FROM customers a JOIN customers b
    ON a.customer_id <> b.customer_id
   AND (a.email = b.email OR a.mobile_phone_number = b.mobile_phone_number
        OR (a.name = b.name AND a.surname = b.surname))
)
SELECT name, surname, email, mobile_phone_number, count(*)::BIGINT AS num_records,
       string_agg(customer_id, ', ' ORDER BY customer_id, source_id) AS customer_ids,
       string_agg(source_id::VARCHAR, ', ' ORDER BY customer_id, source_id) AS source_channels
FROM m GROUP BY name, surname, email, mobile_phone_number
HAVING count(*) > 1
ORDER BY num_records DESC, name NULLS LAST, surname NULLS LAST, email NULLS LAST,
         mobile_phone_number NULLS LAST
LIMIT 100
"""


# ---------------------------------------------------------------------------
# candidate pairs


def _key_rows(customers: DataFrame) -> DataFrame:
    """(customer_id, kind, value): one row per record and present key value."""
    parts = []
    for kind, cols in KEYS.items():
        value = cols[0] if len(cols) == 1 else F.to_json(F.array(*cols))
        parts.append(
            customers.where(_present(cols))
            .select("customer_id", F.lit(kind).alias("kind"),
                    (F.col(value) if isinstance(value, str) else value).alias("value")))
    return reduce(DataFrame.unionByName, parts)


def _key_values(customers: DataFrame) -> DataFrame:
    """(customer_id, kind, value): one row per distinct id and present key value."""
    return _key_rows(customers).distinct()


def duplicate_key_groups(customers: DataFrame) -> DataFrame:
    """Emails, phones and full names held by two or more customer ids: kind,
    key value, number of ids and number of records, largest groups first.
    One row per shared key, however many ids share it."""
    kv = customers.select("customer_id", *sorted({c for cols in KEYS.values() for c in cols}))
    parts = []
    for kind, cols in KEYS.items():
        value = F.col(cols[0]) if len(cols) == 1 else F.to_json(F.array(*cols))
        parts.append(kv.where(_present(cols)).select(F.lit(kind).alias("kind"), value.alias("value"), "customer_id"))
    per_id = reduce(DataFrame.unionByName, parts).groupBy("kind", "value", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_id.groupBy("kind", "value")
            .agg(F.count(F.lit(1)).alias("n_ids"), F.sum("n").alias("n_records"))
            .where(F.col("n_ids") > 1).orderBy(F.desc("n_ids"), F.desc("n_records"), "kind", "value"))


def duplicate_key_members(customers: DataFrame) -> DataFrame:
    """Each customer id that shares an email, phone or full name with another,
    once per shared key: kind, value, customer_id and the key's smallest id.
    It holds the same links as a list of pairs, in linear size."""
    kv = _key_values(customers)
    shared = kv.groupBy("kind", "value").agg(F.min("customer_id").alias("first_id"), F.count(F.lit(1)).alias("n_ids"))
    return kv.join(shared.where(F.col("n_ids") > 1).drop("n_ids"), ["kind", "value"])


DUPLICATE_KEY_MEMBERS_SQL = """
WITH kv AS (
  SELECT DISTINCT customer_id, 'email' AS kind, email AS value FROM customers WHERE email IS NOT NULL
  UNION SELECT DISTINCT customer_id, 'phone', mobile_phone_number FROM customers WHERE mobile_phone_number IS NOT NULL
  UNION SELECT DISTINCT customer_id, 'name', to_json([name, surname])::VARCHAR FROM customers
        WHERE name IS NOT NULL AND surname IS NOT NULL
)
SELECT kind, value, customer_id, min(customer_id) OVER (PARTITION BY kind, value) AS first_id
FROM kv QUALIFY count(*) OVER (PARTITION BY kind, value) > 1
"""


DUPLICATE_KEY_GROUPS_SQL = """
WITH kv AS (
  SELECT customer_id, 'email' AS kind, email AS value FROM customers WHERE email IS NOT NULL
  UNION ALL SELECT customer_id, 'phone', mobile_phone_number FROM customers WHERE mobile_phone_number IS NOT NULL
  UNION ALL SELECT customer_id, 'name', to_json([name, surname])::VARCHAR FROM customers
        WHERE name IS NOT NULL AND surname IS NOT NULL
)
SELECT kind, value, count(DISTINCT customer_id) AS n_ids, count(*) AS n_records
FROM kv GROUP BY kind, value HAVING count(DISTINCT customer_id) > 1
"""


def duplicate_candidate_pairs(customers: DataFrame) -> DataFrame:
    """Every unordered pair of different ids whose records share a key, with
    the rules that matched (id_a < id_b by code point)."""
    kv = _key_values(customers)
    a, b = kv.alias("a"), kv.alias("b")
    pairs = (
        a.join(b, (F.col("a.kind") == F.col("b.kind")) & (F.col("a.value") == F.col("b.value"))
               & (F.col("a.customer_id") < F.col("b.customer_id")))
        .select(F.col("a.customer_id").alias("id_a"), F.col("b.customer_id").alias("id_b"),
                F.col("a.kind").alias("kind"))
    )
    return pairs.groupBy("id_a", "id_b").agg(
        F.max(F.col("kind") == "email").alias("by_email"),
        F.max(F.col("kind") == "phone").alias("by_phone"),
        F.max(F.col("kind") == "name").alias("by_name"),
    )


DUPLICATE_CANDIDATE_PAIRS_SQL = """
SELECT a.customer_id AS id_a, b.customer_id AS id_b,
       coalesce(bool_or(a.email = b.email), false) AS by_email,
       coalesce(bool_or(a.mobile_phone_number = b.mobile_phone_number), false) AS by_phone,
       coalesce(bool_or(a.name = b.name AND a.surname = b.surname), false) AS by_name
FROM customers a JOIN customers b
  ON a.customer_id < b.customer_id
 AND (a.email = b.email OR a.mobile_phone_number = b.mobile_phone_number
      OR (a.name = b.name AND a.surname = b.surname))
GROUP BY a.customer_id, b.customer_id
"""


# ---------------------------------------------------------------------------
# identity clusters


def connected_ids(spark: SparkSession, edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connected components of a bipartite graph of ids and key values.

    ``edges`` holds (customer_id, key); ``nodes`` the distinct ids.  Ids are
    numbered, and each key links its ids to the smallest of their numbers.  In
    every round a node merges into the neighbour (or itself) that comes first in
    an order drawn for the round, and only links between different groups
    go on.  The links thus shrink geometrically, also along chains; the merges
    are followed to their end afterwards.  Returns (customer_id, cluster_id),
    the smallest id of each component.
    """
    numbered = written(nodes.select("customer_id", F.monotonically_increasing_id().alias("node")), "ids")
    ends = edges.join(numbered, "customer_id").select("key", "node")
    hubs = ends.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    links = written(ends.join(hubs, "key").where("node <> hub")
                    .select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct(), "links")
    merges = []
    while not links.isEmpty():
        order = F.xxhash64("b", F.lit(len(merges)))
        near = links.union(links.select("b", "a")).union(links.select("a", "a")).union(links.select("b", "b"))
        merged = written(near.groupBy("a").agg(F.min_by("b", order).alias("into")), "merges")
        merges.append(merged)
        a, b = (merged.select(F.col("a").alias(end), F.col("into").alias(f"{end}_into")) for end in ("a", "b"))
        links = written(links.join(a, "a").join(b, "b").where("a_into <> b_into")
                        .select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b"))
                        .distinct(), "links")
    placed = numbered.withColumn("root", F.col("node"))
    if merges:
        roots = merges.pop()
        while merges:
            later = roots.select(F.col("a").alias("into"), F.col("into").alias("root"))
            roots = (merges.pop().join(later, "into", "left")
                     .select("a", F.coalesce("root", "into").alias("into")))
        placed = numbered.join(roots.withColumnRenamed("a", "node"), "node", "left").select(
            "customer_id", F.coalesce("into", "node").alias("root"))
    placed = written(placed.select("customer_id", "root"), "placed-ids")
    first = placed.groupBy("root").agg(F.min("customer_id").alias("cluster_id"))
    return written(placed.join(first, "root").select("customer_id", "cluster_id"), "clusters")


def customer_identity_clusters(spark: SparkSession, customers: DataFrame) -> DataFrame:
    """One row per distinct id: its cluster (smallest id of its connected
    component through shared keys) and the component's size."""
    edges = _key_rows(customers).select("customer_id", F.concat_ws("\u0001", "kind", "value").alias("key"))
    nodes = customers.select("customer_id").distinct()
    clusters = connected_ids(spark, edges, nodes)
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "cluster_id").select(
        "customer_id", "cluster_id", F.col("cluster_size").cast("bigint"))


def duplicate_detection_recall(spark: SparkSession, customers: DataFrame,
                               truth: DataFrame) -> DataFrame:
    """Share of planted duplicates whose cluster equals their original's, per type."""
    clusters = customer_identity_clusters(spark, customers)
    planted = truth.where(F.col("duplicate_of").isNotNull()).select(
        "customer_id", "duplicate_of", "match_type")
    dup = clusters.select("customer_id", F.col("cluster_id").alias("dup_cluster"))
    orig = clusters.select(F.col("customer_id").alias("duplicate_of"),
                           F.col("cluster_id").alias("orig_cluster"))
    scored = (
        planted.join(dup, "customer_id", "left").join(orig, "duplicate_of", "left")
        .select("match_type",
                (F.coalesce(F.col("dup_cluster") == F.col("orig_cluster"), F.lit(False)))
                .alias("found"))
        .groupBy("match_type")
        .agg(F.count(F.lit(1)).alias("planted"), F.sum(F.col("found").cast("long")).alias("found"))
    )
    kinds = spark.createDataFrame([("contact",), ("name",)], "match_type string")
    return (
        kinds.join(scored, "match_type", "left")
        .select("match_type",
                F.coalesce("planted", F.lit(0)).cast("bigint").alias("planted"),
                F.coalesce("found", F.lit(0)).cast("bigint").alias("found"))
        .withColumn("recall", F.try_divide(F.col("found").cast("double"),
                                           F.when(F.col("planted") > 0, F.col("planted").cast("double"))))
        .orderBy("match_type")
    )


# ---------------------------------------------------------------------------
# jobs


def duplicate_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_customers(read_delivered(spark, root, "customers"))


def duplicate_candidate_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_candidate_pairs(read_delivered(spark, root, "customers"))


def customer_identity_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_identity_clusters(spark, read_delivered(spark, root, "customers"))


def duplicate_detection_recall_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_detection_recall(spark, read_delivered(spark, root, "customers"),
                                      read_delivered(spark, root, "customer_truth"))


def duplicate_key_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_key_groups(read_delivered(spark, root, "customers"))


def duplicate_key_members_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_key_members(read_delivered(spark, root, "customers"))
