SELECT path, load_key, load_class FROM audited
