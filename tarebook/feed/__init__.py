"""Raw feed processing: validation, cleaning and error reporting for file drops of weighing records."""
