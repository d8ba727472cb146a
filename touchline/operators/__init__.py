"""Generic DataFrame operators: matching, keys, reshaping, upserts, column sets."""
