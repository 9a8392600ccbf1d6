"""Basket analysis, households and the learned incident models."""

from collections import defaultdict

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from rowsmith.plans import households
from rowsmith.queries import models
from rowsmith.queries.models import FREQUENT_PRODUCT_PAIRS_SQL, PRODUCT_ASSOCIATION_RULES_SQL
from rowsmith.plans.incidents import current_records
from rowsmith.tables import read_table
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark


def test_frequent_pairs_match_sql(spark, tables_dir, odd_dir):
    for folder in (tables_dir, odd_dir):
        got = rows_of_spark(models.frequent_product_pairs(spark, folder))
        assert_same_rows(got, rows_of_duck(duck(folder), FREQUENT_PRODUCT_PAIRS_SQL))


def test_association_rules_match_sql(spark, tables_dir, odd_dir):
    for folder in (tables_dir, odd_dir):
        got = rows_of_spark(models.product_association_rules(spark, folder))
        assert_same_rows(got, rows_of_duck(duck(folder), PRODUCT_ASSOCIATION_RULES_SQL))


def _key(s):
    return s.strip().lower() if s is not None else None


def _union_find_households(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups = defaultdict(list)
    for cid, fname, lname, street, zipcode in rows:
        parent.setdefault(cid, cid)
        key = _key
        if key(street) is not None and zipcode is not None:
            groups[("a", key(street), zipcode)].append(cid)
        if key(fname) is not None and key(lname) is not None and zipcode is not None:
            groups[("n", key(fname), key(lname), zipcode)].append(cid)
    for members in groups.values():
        for m in members[1:]:
            union(members[0], m)
    comp = {c: find(c) for c in parent}
    sizes = defaultdict(int)
    for c in comp.values():
        sizes[c] += 1
    return sorted((c, comp[c], sizes[comp[c]]) for c in comp)


def test_households_match_union_find(spark, tables_dir):
    customers = read_table(spark, tables_dir, "customers")
    rows = [tuple(r) for r in customers.select("customer_id", "customer_fname", "customer_lname",
                                               "customer_street", "customer_zipcode").collect()]
    got = sorted(tuple(r) for r in models.customer_households(spark, tables_dir).collect())
    assert got == _union_find_households(rows)


def test_households_chain_and_odd_rows(spark):
    # Made-up customers: 1-2 share an address, 2-3 share a name and zip, 4 is alone,
    # 5 has null street and name fields and must not link to anything.
    rows = [
        (1, "Ann", "Lee", "1 Oak St", "00001"),
        (2, " bob", "Kim", "1 OAK ST ", "00001"),
        (3, "BOB", "kim ", "9 Elm St", "00001"),
        (4, "Ann", "Lee", "1 Oak St", "00002"),
        (5, None, None, None, "00001"),
    ]
    df = spark.createDataFrame(rows, "customer_id bigint, customer_fname string, customer_lname string, "
                                     "customer_street string, customer_zipcode string")
    got = sorted(tuple(r) for r in households.customer_households(df).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]


def test_arrest_classifier_quality(spark, tables_dir):
    scored = models.arrest_classifier(spark, tables_dir)
    truth = current_records(read_table(spark, tables_dir, "crimes")).where(
        (F.col("year") >= 2018) & F.col("arrest").isNotNull()).select("id", "arrest")
    joined = scored.join(truth, "id").select(F.col("arrest").cast("double").alias("label"),
                                             "arrest_probability")
    assert joined.count() == truth.count() == scored.count()
    assert joined.where((F.col("arrest_probability") < 0) | (F.col("arrest_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="arrest_probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(joined)
    assert auc >= 0.78, auc


def test_type_from_description_accuracy(spark, tables_dir):
    predicted = models.crime_type_from_description(spark, tables_dir)
    labels = (current_records(read_table(spark, tables_dir, "crimes"))
              .where(F.col("year") >= 2018)
              .select("id", F.upper(F.trim("crime_type")).alias("label"))
              .where(F.col("label").isNotNull() & (F.col("label") != "")))
    joined = predicted.join(labels, "id")
    assert joined.count() == labels.count() == predicted.count()
    accuracy = joined.where(F.col("label") == F.col("predicted_type")).count() / joined.count()
    assert accuracy >= 0.90, accuracy


def test_kmeans_centres_cover_all_points(spark, tables_dir):
    centres = models.crime_hotspot_kmeans(spark, tables_dir).collect()
    assert len(centres) == 8
    n_points = current_records(read_table(spark, tables_dir, "crimes")).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).count()
    assert sum(r.n_incidents for r in centres) == n_points


def test_frequent_pairs_pruning_is_exact(spark):
    import itertools
    import random
    from collections import Counter

    from rowsmith.plans import baskets as bk
    rng = random.Random(3)
    # Made-up order items: skewed product popularity, repeated lines, and one very large basket.
    rows = []
    item_id = 0
    for order in range(1, 400):
        for _ in range(rng.randint(1, 6)):
            item_id += 1
            product = int(rng.paretovariate(1.2)) % 60
            rows.append((item_id, order, product))
            if rng.random() < 0.1:
                rows.append((item_id, order, product))
    for product in range(60):
        item_id += 1
        rows.append((item_id, 999, product))
    items = spark.createDataFrame(rows, "order_item_id bigint, order_item_order_id bigint, "
                                        "order_item_product_id bigint")
    baskets = {}
    for _, order, product in rows:
        baskets.setdefault(order, set()).add(product)
    pair_counts = Counter(p for b in baskets.values() for p in itertools.combinations(sorted(b), 2))
    for k in (1, 5, 40):
        want = sorted(pair_counts.items(), key=lambda x: (-x[1], x[0]))[:k]
        want = [(i + 1, a, b, n) for i, ((a, b), n) in enumerate(want)]
        got = [tuple(r) for r in bk.frequent_pairs(items, k).orderBy("rank").collect()]
        assert got == want


def test_components_long_chain(spark):
    from rowsmith.operators.components import connected_components
    # Made-up chain: node i shares key i with node i + 1, so the component is 60 long.
    n = 60
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node bigint")
    links = spark.createDataFrame([(i, f"k{i}") for i in range(n - 1)] + [(i + 1, f"k{i}") for i in range(n - 1)],
                                  "node bigint, group_key string")
    got = {r.node: r.component for r in connected_components(nodes, links, max_iterations=20).collect()}
    assert got == {i: 0 for i in range(n)}
