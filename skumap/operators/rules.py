"""Ordered keyword and price rules, folded into Spark ``CASE WHEN`` expressions.

A rule set is plain data: an ordered list of :class:`Rule` and a default label.
:func:`rule_label` folds it into one Column, the first matching rule winning,
so tagging is a narrow projection that stays inside whole-stage codegen; no
join and no Python UDF is involved. The fixed rule sets of clients A and B,
the annotators' guide rules and the rules stored in a ``tag_rules`` table all
go through the same fold.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skumap.functions.paths import path_level, split_label_path
from skumap.functions.prices import parse_price
from skumap.functions.text import contains_all, contains_any, fold_case

# Label given when no rule matches; these rows are left to the classifiers.
NEEDS_MODEL = "Needs_ML_Prediction"


@dataclass(frozen=True)
class Rule:
    """One rule: text tests on a field, an optional price range, and a label.

    The text test applies when ``all_terms`` or ``any_terms`` is not empty:
    every ``all_terms`` term and, if given, one ``any_terms`` term must be a
    substring of the lower-cased field. The price test applies when a bound is
    set. ``terms_or_price`` chooses whether one applying test suffices or all
    must hold. A null field or price fails its test.
    """

    label: str
    all_terms: tuple[str, ...] = ()
    any_terms: tuple[str, ...] = ()
    price_min: float | None = None
    price_max: float | None = None
    min_inclusive: bool = False
    max_inclusive: bool = False
    terms_or_price: bool = False
    match_field: str = "product_name"
    rule_id: int | None = None

    def condition(self, texts: dict[str, Column], price: Column) -> Column:
        tests = []
        if self.all_terms or self.any_terms:
            text = texts[self.match_field]
            test = contains_all(text, self.all_terms)
            if self.any_terms:
                test = test & contains_any(text, self.any_terms)
            tests.append(test)
        if self.price_min is not None or self.price_max is not None:
            test = F.lit(True)
            if self.price_min is not None:
                test = test & (price >= self.price_min if self.min_inclusive else price > self.price_min)
            if self.price_max is not None:
                test = test & (price <= self.price_max if self.max_inclusive else price < self.price_max)
            tests.append(F.coalesce(test, F.lit(False)))
        if not tests:
            return F.lit(not self.terms_or_price)
        combined = tests[0]
        for test in tests[1:]:
            combined = (combined | test) if self.terms_or_price else (combined & test)
        return combined


@dataclass(frozen=True)
class RuleSet:
    """An ordered list of rules with the label used when none matches."""

    rules: tuple[Rule, ...]
    default: str | None = NEEDS_MODEL
    fields: tuple[str, ...] = field(default=("product_name",))


def rule_label(rule_set: RuleSet, texts: dict[str, Column], price: Column) -> Column:
    """The label of the first matching rule, else the rule set's default."""
    if not rule_set.rules:
        return F.lit(rule_set.default).cast("string")
    first, *rest = rule_set.rules
    expr = F.when(first.condition(texts, price), F.lit(first.label))
    for rule in rest:
        expr = expr.when(rule.condition(texts, price), F.lit(rule.label))
    return expr.otherwise(F.lit(rule_set.default).cast("string"))


def rule_match(rule_set: RuleSet, texts: dict[str, Column], price: Column) -> Column:
    """Struct ``(label, rule_id)`` of the first matching rule; the default and a
    null id when none matches."""

    def hit(rule: Rule) -> Column:
        return F.struct(F.lit(rule.label).alias("label"), F.lit(rule.rule_id).cast("bigint").alias("rule_id"))

    miss = F.struct(F.lit(rule_set.default).cast("string").alias("label"), F.lit(None).cast("bigint").alias("rule_id"))
    if not rule_set.rules:
        return miss
    first, *rest = rule_set.rules
    expr = F.when(first.condition(texts, price), hit(first))
    for rule in rest:
        expr = expr.when(rule.condition(texts, price), hit(rule))
    return expr.otherwise(miss)


# ---------------------------------------------------------------------------
# Production rules of clients A and B, in priority order.
# ---------------------------------------------------------------------------

# Client A category paths: the first matching rule wins.
CLIENT_A_CATEGORY = RuleSet(
    rules=(
        Rule("Audio > Headphones > Over-Ear (Noise Cancelling)", all_terms=("headphone",), any_terms=("noise cancelling", "anc")),
        Rule("Audio > Speakers > Portable Bluetooth", all_terms=("speaker", "bluetooth")),
        Rule("Computing > Accessories > Keyboards (Mechanical)", all_terms=("mechanical keyboard",)),
        Rule("Computing > Accessories > Webcams", all_terms=("webcam",)),
        Rule("Mobile > Phones > Premium Tier", any_terms=("pro", "max", "ultra"), price_min=40000, terms_or_price=True),
        Rule("Mobile > Phones > Mid-Tier", all_terms=("phone",), price_min=20000, price_max=60000, min_inclusive=True, max_inclusive=True),
        Rule("Mobile > Phones > Value Tier", all_terms=("phone",)),
    )
)

# Client B departments: the first keyword list with a hit wins.
CLIENT_B_DEPARTMENT = RuleSet(
    rules=(
        Rule("Electronics", any_terms=("phone", "cable", "charger", "speaker", "headphone", "webcam", "keyboard", "earbuds", "power bank", "mouse")),
        Rule("Home & Kitchen", any_terms=("heater", "kettle", "blender", "purifier", "cookware", "kitchen", "geyser")),
        Rule("Apparel & Accessories", any_terms=("shirt", "shoes", "watch", "jeans")),
    )
)

# Client B price tiers: Value below 2000, Mid-Range 2000-8000 inclusive,
# Premium above 8000; no price gives no tier.
CLIENT_B_PRICE_TIER = RuleSet(
    rules=(
        Rule("Value", price_max=2000),
        Rule("Mid-Range", price_min=2000, price_max=8000, min_inclusive=True, max_inclusive=True),
        Rule("Premium", price_min=8000),
    ),
    default=None,
)

# ---------------------------------------------------------------------------
# The annotators' written guide: other thresholds, order and keyword lists.
# ---------------------------------------------------------------------------

GUIDE_CLIENT_A_CATEGORY = RuleSet(
    rules=(
        Rule("Mobile > Phones > Premium Tier", any_terms=("pro", "max", "ultra"), price_min=60000, terms_or_price=True),
        Rule("Mobile > Phones > Mid-Tier", price_min=20000, price_max=60000, min_inclusive=True, max_inclusive=True),
        Rule("Mobile > Phones > Value Tier", all_terms=("phone",)),
        Rule("Computing > Accessories > Keyboards (Mechanical)", all_terms=("keyboard", "mechanical")),
        Rule("Computing > Accessories > Webcams", all_terms=("webcam",)),
        Rule("Audio > Headphones > Over-Ear (Noise Cancelling)", all_terms=("headphone",), any_terms=("noise cancelling", "anc")),
        Rule("Audio > Speakers > Portable Bluetooth", all_terms=("speaker", "bluetooth")),
    )
)

GUIDE_CLIENT_B_DEPARTMENT = RuleSet(
    rules=(
        Rule("Electronics", any_terms=("phone", "cable", "charger", "speaker", "headphone", "webcam", "keyboard")),
        Rule("Home & Kitchen", any_terms=("heater", "kettle", "blender", "purifier", "cookware", "kitchen")),
        Rule("Apparel & Accessories", any_terms=("shirt", "shoes", "watch", "jeans", "women's")),
    )
)

GUIDE_CLIENT_B_PRICE_TIER = CLIENT_B_PRICE_TIER

# Output column -> rule set, for the production rules and the guide.
PRODUCTION_RULES = {
    "rule_based_clienta_category": CLIENT_A_CATEGORY,
    "rule_based_clientb_department": CLIENT_B_DEPARTMENT,
    "rule_based_clientb_price_tier": CLIENT_B_PRICE_TIER,
}
GUIDE_RULES = {
    "guide_clienta_category": GUIDE_CLIENT_A_CATEGORY,
    "guide_clientb_department": GUIDE_CLIENT_B_DEPARTMENT,
    "guide_clientb_price_tier": GUIDE_CLIENT_B_PRICE_TIER,
}

LEVEL_COLUMNS = ("clienta_level_1", "clienta_level_2", "clienta_level_3")


def apply_rule_sets(
    df: DataFrame,
    rule_sets: dict[str, RuleSet],
    price_col: str = "actual_price",
    name_col: str = "product_name",
    parsed: bool = False,
) -> DataFrame:
    """Append one label column per rule set.

    ``price_col`` holds raw price text unless ``parsed`` is true. The name is
    lower-cased once in a projection, so every keyword test reads it once.
    """
    price = F.col(price_col) if parsed else parse_price(price_col)
    work = df.withColumns({"__price": price, "__name": fold_case(name_col)})
    texts = {"product_name": F.col("__name")}
    labels = {name: rule_label(rs, texts, F.col("__price")) for name, rs in rule_sets.items()}
    return work.withColumns(labels).drop("__price", "__name")


def tag_by_rules(df: DataFrame, price_col: str = "actual_price", name_col: str = "product_name", parsed: bool = False) -> DataFrame:
    """Tag every row with the client A path, client B department and tier.

    Appends the three ``rule_based_*`` labels and the first three levels of the
    path (``clienta_level_1..3``). No row is dropped: a row whose price does not
    parse keeps its name rules and gets a null tier. A miss is labelled
    ``Needs_ML_Prediction``, which splits into a level 1 of that name.
    """
    tagged = apply_rule_sets(df, PRODUCTION_RULES, price_col, name_col, parsed)
    parts = split_label_path("rule_based_clienta_category")
    return tagged.withColumns({name: path_level(parts, i) for i, name in enumerate(LEVEL_COLUMNS)})


RULE_OUTPUT_COLUMNS = (
    "upload_id",
    "line_no",
    "product_id",
    "product_name",
    "about_product",
    "actual_price",
    "rule_based_clienta_category",
    "rule_based_clientb_department",
    "rule_based_clientb_price_tier",
    *LEVEL_COLUMNS,
)


def rule_output(tagged: DataFrame) -> DataFrame:
    """The stored projection of rule-tagged listings; the price stays raw text."""
    return tagged.select(*RULE_OUTPUT_COLUMNS)


def tag_by_guide_rules(df: DataFrame, price_col: str = "actual_price", name_col: str = "product_name") -> DataFrame:
    """Tag rows by the annotators' guide rules (``guide_*`` columns)."""
    return apply_rule_sets(df, GUIDE_RULES, price_col, name_col)


# ---------------------------------------------------------------------------
# Rules stored as data.
# ---------------------------------------------------------------------------


def rules_from_table(rules: DataFrame, inactive: bool = False) -> dict[tuple[str, str], RuleSet]:
    """Read the active rules of a ``tag_rules`` table, and the inactive ones if asked for, into rule sets.

    The rule table is configuration of a few rows per client, so it is read to
    the driver once and compiled into expressions. Rules are ordered by
    priority, then rule id; terms are lower-cased by Spark, exactly as the
    matched field is, and are otherwise kept as written.
    """
    rows = (
        rules.where(F.col("active") | F.lit(inactive))
        .select(
            "client_code",
            "target",
            "match_field",
            "priority",
            "rule_id",
            "label",
            F.transform(F.coalesce("all_terms", F.array().cast("array<string>")), lambda t: F.lower(t)).alias("all_terms"),
            F.transform(F.coalesce("any_terms", F.array().cast("array<string>")), lambda t: F.lower(t)).alias("any_terms"),
            "price_min",
            "price_max",
            "min_inclusive",
            "max_inclusive",
            "terms_or_price",
        )
        .orderBy("client_code", "target", "priority", "rule_id")
        .collect()
    )
    grouped: dict[tuple[str, str], list[Rule]] = {}
    for r in rows:
        grouped.setdefault((r.client_code, r.target), []).append(
            Rule(
                label=r.label,
                all_terms=tuple(t for t in r.all_terms if t is not None),
                any_terms=tuple(t for t in r.any_terms if t is not None),
                price_min=r.price_min,
                price_max=r.price_max,
                min_inclusive=bool(r.min_inclusive),
                max_inclusive=bool(r.max_inclusive),
                terms_or_price=bool(r.terms_or_price),
                match_field=r.match_field,
                rule_id=r.rule_id,
            )
        )
    return {key: RuleSet(rules=tuple(rs)) for key, rs in grouped.items()}


RULE_TABLE_FIELDS = ("product_name", "brand")


def rule_inputs(df: DataFrame, price_col: str = "actual_price") -> tuple[DataFrame, dict[str, Column], Column]:
    """Project the lower-cased text fields and the parsed price once.

    Conditions inside a CASE expression are evaluated lazily, so Spark does not
    share a common sub-expression between them; computing the inputs in a
    projection first means each row lower-cases and parses once, however many
    rules test it.
    """
    fields = [f for f in RULE_TABLE_FIELDS if f in df.columns]
    work = df.withColumns({"__price": parse_price(price_col), **{f"__text_{f}": fold_case(f) for f in fields}})
    return work, {f: F.col(f"__text_{f}") for f in fields}, F.col("__price")


def drop_rule_inputs(df: DataFrame) -> DataFrame:
    return df.drop("__price", *[f"__text_{f}" for f in RULE_TABLE_FIELDS])


def tag_by_rule_table(
    df: DataFrame,
    rule_sets: dict[tuple[str, str], RuleSet],
    keys: tuple[str, ...] = ("upload_id", "line_no"),
    clients: list[str] | None = None,
) -> DataFrame:
    """One output row per input row and (client_code, target) with rules.

    Columns: ``keys``, client_code, target, label, rule_id. ``clients``
    restricts the rule sets used.
    """
    work, texts, price = rule_inputs(df)
    entries = [
        F.struct(
            F.lit(client).alias("client_code"),
            F.lit(target).alias("target"),
            rule_match(rs, texts, price).alias("match"),
        )
        for (client, target), rs in sorted(rule_sets.items())
        if clients is None or client in clients
    ]
    if not entries:
        empty = F.array().cast("array<struct<client_code:string,target:string,match:struct<label:string,rule_id:bigint>>>")
        tagged = work.select(*keys, F.explode(empty).alias("t"))
    else:
        tagged = work.select(*keys, F.explode(F.array(*entries)).alias("t"))
    return tagged.select(
        *keys,
        F.col("t.client_code").alias("client_code"),
        F.col("t.target").alias("target"),
        F.col("t.match.label").alias("label"),
        F.col("t.match.rule_id").alias("rule_id"),
    )


def rule_effects(df: DataFrame, rules: DataFrame) -> DataFrame:
    """What each rule of a ``tag_rules`` table contributes, inactive rules as if they were switched on.

    A rule's rivals are the other active rules of its client and target. ``matched_rows`` are the listings
    it matches, ``deciding_rows`` those of them that no rival before it (by priority, then rule id) matches,
    and ``sole_rows`` those that no rival matches at all. Listings are first counted by the
    set of rules they match, of which there are few, so what is worked out per rule doesn't grow with the data.
    """
    active = {r.rule_id for r in rules.where("active").select("rule_id").collect()}
    work, texts, price = rule_inputs(df)

    def matches(rule_set: RuleSet) -> Column:
        entry = lambda r: F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"), F.lit(r.rule_id in active).alias("active"))
        return F.filter(F.array(*[F.when(r.condition(texts, price), entry(r)) for r in rule_set.rules]), lambda m: m.isNotNull())

    tested = [matches(rule_set) for rule_set in rules_from_table(rules, inactive=True).values()]
    counted = rules.select("rule_id", "client_code", "target", "label", "active")
    if not tested:
        return counted.select("*", *[F.lit(0).cast("bigint").alias(c) for c in ("matched_rows", "deciding_rows", "sole_rows")])
    together = work.select(F.explode(F.array(*tested)).alias("matched")).where(F.size("matched") > 0).groupBy("matched").agg(F.count(F.lit(1)).alias("rows"))
    each = together.select("matched", "rows", F.posexplode("matched").alias("place", "rule"))
    rivals = lambda found: F.size(F.filter(found, lambda m: m["active"] & (m["rule_id"] != F.col("rule.rule_id"))))
    effects = each.groupBy(F.col("rule.rule_id").alias("rule_id")).agg(
        F.sum("rows").alias("matched_rows"),
        F.sum(F.when(rivals(F.slice("matched", 1, F.col("place"))) == 0, F.col("rows"))).alias("deciding_rows"),
        F.sum(F.when(rivals(F.col("matched")) == 0, F.col("rows"))).alias("sole_rows"),
    )
    return counted.join(effects, "rule_id", "left").fillna(0, ["matched_rows", "deciding_rows", "sole_rows"])
