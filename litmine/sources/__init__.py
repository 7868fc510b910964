"""Readers: article lines and files, labelled CSV exports, stored tables."""
