"""Column-level building blocks: Unicode-aware regex classes, text
normalisation and model-reply parsing."""
