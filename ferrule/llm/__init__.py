"""Preparing text for training language models: quality rules, token counts,
sharding, decontamination, near-duplicates, packing, secrets, URL filters, chat
formatting and language-model scores, each as a Spark job."""
