"""DuckDB SQL fragments shared by the check queries of the jobs.

They restate the parsing and tagging rules in plain SQL, independently of the
Spark code, so that tests can compare a job with a second implementation.
"""

from skumap.operators.features import english_stop_words

# The packaged stop list as a DuckDB list.
STOP_LIST_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in english_stop_words()) + "]"

def parsed_price_sql(col: str) -> str:
    """DuckDB expression: the parsed price of a text column, or NULL."""
    text = f"trim(replace(replace(CAST({col} AS VARCHAR), '₹', ''), ',', ''), ' ' || chr(9) || chr(10) || chr(13))"
    return (
        f"(CASE WHEN regexp_full_match({text}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
        f"THEN TRY_CAST({text} AS DOUBLE) END)"
    )


# Production rules over a relation `src` having product_name and a parsed
# price column `p`; adds the three rule labels.
RULE_LABELS_SQL = """
  CASE
    WHEN contains(lower(product_name), 'headphone') AND (contains(lower(product_name), 'noise cancelling') OR contains(lower(product_name), 'anc')) THEN 'Audio > Headphones > Over-Ear (Noise Cancelling)'
    WHEN contains(lower(product_name), 'speaker') AND contains(lower(product_name), 'bluetooth') THEN 'Audio > Speakers > Portable Bluetooth'
    WHEN contains(lower(product_name), 'mechanical keyboard') THEN 'Computing > Accessories > Keyboards (Mechanical)'
    WHEN contains(lower(product_name), 'webcam') THEN 'Computing > Accessories > Webcams'
    WHEN contains(lower(product_name), 'pro') OR contains(lower(product_name), 'max') OR contains(lower(product_name), 'ultra') OR p > 40000 THEN 'Mobile > Phones > Premium Tier'
    WHEN p BETWEEN 20000 AND 60000 AND contains(lower(product_name), 'phone') THEN 'Mobile > Phones > Mid-Tier'
    WHEN contains(lower(product_name), 'phone') THEN 'Mobile > Phones > Value Tier'
    ELSE 'Needs_ML_Prediction'
  END AS rule_based_clienta_category,
  CASE
    WHEN list_bool_or([contains(lower(product_name), k) FOR k IN ['phone', 'cable', 'charger', 'speaker', 'headphone', 'webcam', 'keyboard', 'earbuds', 'power bank', 'mouse']]) THEN 'Electronics'
    WHEN list_bool_or([contains(lower(product_name), k) FOR k IN ['heater', 'kettle', 'blender', 'purifier', 'cookware', 'kitchen', 'geyser']]) THEN 'Home & Kitchen'
    WHEN list_bool_or([contains(lower(product_name), k) FOR k IN ['shirt', 'shoes', 'watch', 'jeans']]) THEN 'Apparel & Accessories'
    ELSE 'Needs_ML_Prediction'
  END AS rule_based_clientb_department,
  CASE
    WHEN p < 2000 THEN 'Value'
    WHEN p BETWEEN 2000 AND 8000 THEN 'Mid-Range'
    WHEN p > 8000 THEN 'Premium'
  END AS rule_based_clientb_price_tier
"""

# Guide rules, same conventions.
GUIDE_LABELS_SQL = """
  CASE
    WHEN contains(lower(product_name), 'pro') OR contains(lower(product_name), 'max') OR contains(lower(product_name), 'ultra') OR p > 60000 THEN 'Mobile > Phones > Premium Tier'
    WHEN p BETWEEN 20000 AND 60000 THEN 'Mobile > Phones > Mid-Tier'
    WHEN contains(lower(product_name), 'phone') THEN 'Mobile > Phones > Value Tier'
    WHEN contains(lower(product_name), 'keyboard') AND contains(lower(product_name), 'mechanical') THEN 'Computing > Accessories > Keyboards (Mechanical)'
    WHEN contains(lower(product_name), 'webcam') THEN 'Computing > Accessories > Webcams'
    WHEN contains(lower(product_name), 'headphone') AND (contains(lower(product_name), 'noise cancelling') OR contains(lower(product_name), 'anc')) THEN 'Audio > Headphones > Over-Ear (Noise Cancelling)'
    WHEN contains(lower(product_name), 'speaker') AND contains(lower(product_name), 'bluetooth') THEN 'Audio > Speakers > Portable Bluetooth'
    ELSE 'Needs_ML_Prediction'
  END AS guide_clienta_category,
  CASE
    WHEN list_bool_or([contains(lower(product_name), k) FOR k IN ['phone', 'cable', 'charger', 'speaker', 'headphone', 'webcam', 'keyboard']]) THEN 'Electronics'
    WHEN list_bool_or([contains(lower(product_name), k) FOR k IN ['heater', 'kettle', 'blender', 'purifier', 'cookware', 'kitchen']]) THEN 'Home & Kitchen'
    WHEN list_bool_or([contains(lower(product_name), k) FOR k IN ['shirt', 'shoes', 'watch', 'jeans', 'women''s']]) THEN 'Apparel & Accessories'
    ELSE 'Needs_ML_Prediction'
  END AS guide_clientb_department,
  CASE
    WHEN p < 2000 THEN 'Value'
    WHEN p BETWEEN 2000 AND 8000 THEN 'Mid-Range'
    WHEN p > 8000 THEN 'Premium'
  END AS guide_clientb_price_tier
"""

# tag_by_rules over raw_listings, as a CTE body.
TAGGED_LISTINGS_SQL = f"""
  SELECT upload_id, line_no, product_id, product_name, about_product, actual_price,
         rule_based_clienta_category, rule_based_clientb_department, rule_based_clientb_price_tier,
         string_split(rule_based_clienta_category, ' > ')[1] AS clienta_level_1,
         string_split(rule_based_clienta_category, ' > ')[2] AS clienta_level_2,
         string_split(rule_based_clienta_category, ' > ')[3] AS clienta_level_3
  FROM (SELECT *, {RULE_LABELS_SQL} FROM (SELECT *, {parsed_price_sql('actual_price')} AS p FROM raw_listings))
"""

# read_tagged_export over tagged_exports, as a CTE body.
EXPORT_LEVELS_SQL = f"""
  SELECT run_id, product_id, product_name,
         {parsed_price_sql('actual_price')} AS actual_price,
         predicted_clienta_category,
         parts[1] AS cat_level_1,
         coalesce(parts[2], 'N/A') AS cat_level_2,
         coalesce(CASE WHEN len(parts) >= 3 THEN array_to_string(parts[3:], ' > ') END, 'N/A') AS cat_level_3
  FROM (SELECT *, string_split(predicted_clienta_category, ' > ') AS parts FROM tagged_exports)
"""
