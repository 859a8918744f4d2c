"""Models trained on the abstracts and their reader annotations."""
