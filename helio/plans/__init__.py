"""Composed jobs: the lazy warehouse model, reports, exports, staging and warehouse loads."""
