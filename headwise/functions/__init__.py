"""Column expressions: null tokens and Unicode stripping, prompt templates, reply parsing."""
