"""Column expressions shared by the jobs: cleaning, tokenising, stop words, globs."""
