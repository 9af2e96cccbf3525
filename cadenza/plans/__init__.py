"""Multi-step jobs: the popularity model and the text reports."""
