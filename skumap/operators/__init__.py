"""DataFrame -> DataFrame operators: cleaning, rules, analyses, features, models."""
