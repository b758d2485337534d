"""Column expressions: text cleaning, metrics with explicit bases, week keys."""
