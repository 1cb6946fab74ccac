"""Jobs that keep stored tables up to date as batches, corrections and new lookup files arrive."""
