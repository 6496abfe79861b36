import random

from skumap.operators.rule_index import tag_by_own_rules
from skumap.operators.rule_suggestions import suggested_terms

RULES = (
    "rule_id long, client_code string, target string, match_field string, priority int, label string, all_terms array<string>, any_terms array<string>, "
    "price_min double, price_max double, min_inclusive boolean, max_inclusive boolean, terms_or_price boolean, active boolean"
)
LISTINGS = "upload_id long, line_no int, client_code string, product_name string, brand string, actual_price string"


def first_label(rules, name, brand, price):
    """Label and rule id of the first of the sorted rules that holds."""
    for rule in rules:
        _, _, _, field, _, label, every, some, low, high, low_in, high_in, either, _ = rule
        text = brand if field == "brand" else name
        tests = []
        if every or some:
            tests.append(text is not None and all(t.lower() in text.lower() for t in every) and (not some or any(t.lower() in text.lower() for t in some)))
        if low is not None or high is not None:
            above = low is None or (price is not None and (price >= low if low_in else price > low))
            below = high is None or (price is not None and (price <= high if high_in else price < high))
            tests.append(price is not None and above and below)
        if any(tests) if either else all(tests):
            return label, rule[0]
    return "Needs_ML_Prediction", None


def test_ten_thousand_rules_equal_brute_force(spark):
    rng = random.Random(5)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    words = ["".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3]))) for _ in range(900)] + ["Été", "x", "₹5"]
    pick = lambda *sizes: rng.sample(words, rng.choice(sizes))
    rules = []
    for i in range(10_000):
        low, high = rng.choice([(None, None)] * 6 + [(100.0, None), (None, 200.0), (100.0, 200.0)])
        every, some = rng.choice([(pick(1, 2), []), ([], pick(1, 3)), (pick(1), pick(2))]) if rng.random() < 0.97 else ([], [])
        if not every and not some and low is None and high is None:
            low, high = 150.0, 160.0
        field = "brand" if rng.random() < 0.1 else "product_name"
        flags = [rng.random() < 0.5 for _ in range(2)]
        rules.append((i, f"client {i % 1500 if i % 3 else 0}", f"target {i % 2}", field, rng.randrange(9), f"label {i}", every, some, low, high, *flags, rng.random() < 0.05, rng.random() < 0.9))
    text = lambda n: None if rng.random() < 0.03 else " ".join(rng.choices(words, k=n)).title()
    lines = [(1, i, f"client {0 if i % 3 == 0 else rng.randrange(1600)}", text(6), text(1), rng.choice(["100", "₹150", "200", "1,000", "n/a", None])) for i in range(1200)]
    lines += lines[:50] * 3 + [(2, 1, None, "Bada", "", "5"), (2, 2, "client 1", "", "", "")]

    by_target = {}
    for rule in sorted((r for r in rules if r[13]), key=lambda r: (r[4], r[0])):
        by_target.setdefault(rule[1], {}).setdefault(rule[2], []).append(rule)
    expected = []
    for upload, line, client, name, brand, price in lines:
        value = {"100": 100.0, "₹150": 150.0, "200": 200.0, "1,000": 1000.0, "5": 5.0}.get(price)
        expected += [(upload, line, client, target, *first_label(own, name, brand, value)) for target, own in by_target.get(client, {}).items()]
    got = tag_by_own_rules(spark.createDataFrame(lines, LISTINGS), spark.createDataFrame(rules, RULES))
    order = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, got.collect()), key=order) == sorted(expected, key=order)
    assert 500 < sum(row[5] is not None for row in expected) < len(expected)


def test_no_rules_or_no_listings_give_no_rows(spark):
    rule = (1, "C", "category", "product_name", 1, "Cables", ["cable"], [], None, None, None, None, False, True)
    line = (1, 1, "C", "USB Cable", None, "5")
    for lines, rules in (([], [rule]), ([line], []), ([line], [rule[:-1] + (False,)])):
        assert tag_by_own_rules(spark.createDataFrame(lines, LISTINGS), spark.createDataFrame(rules, RULES)).count() == 0


def test_suggested_terms_count_hits_inside_words(spark):
    names = ["Steel kettle"] * 6 + ["KETTLES for tea"] * 3 + ["kettle lamp", "fan", "fantasy tv", None]
    labels = ["Kettles"] * 9 + ["Lamps", "Fans", "Books", "Kettles"]
    labelled = spark.createDataFrame(list(zip(names, labels)) + [("kettle", None)], "product_name string, label string")
    missed = spark.createDataFrame([("Tea Kettle",), ("Tea Kettle",), ("kettlebell",), ("tv",), (None,)], "product_name string")
    get = lambda **limits: {r.term: tuple(r)[1:] for r in suggested_terms(labelled, missed, "label", **limits).collect()}
    assert get() == {"kettle": ("Kettles", 10, 9, 0.9, 3), "steel": ("Kettles", 6, 6, 1.0, 0)}
    few = get(least_rows=1, least_precision=0.5)
    assert few["fan"] == ("Books", 2, 1, 0.5, 0) and few["tv"] == ("Books", 1, 1, 1.0, 1) and few["tea"] == ("Kettles", 3, 3, 1.0, 2)
    assert suggested_terms(labelled.limit(0), missed, "label").count() == 0
