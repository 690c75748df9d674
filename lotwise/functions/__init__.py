"""Column-level building blocks: keys, codes, dates, money, cleansing and masking."""
