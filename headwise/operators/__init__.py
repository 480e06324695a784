"""DataFrame steps: schema checks, missing values, messages, the model call, labels."""
