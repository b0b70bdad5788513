"""Training-data operators: token files, near and exact duplicates, benchmark leaks, web archives,
language, quality, tokenisation and main-text extraction, each as Spark jobs over whole tables."""
