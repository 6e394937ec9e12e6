SELECT load_key, duplicate FROM verdicts
