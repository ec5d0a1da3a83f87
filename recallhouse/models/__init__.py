"""Statistical models of learners, words and memory, fitted on the review log."""
