SELECT path, include_flag FROM audited
