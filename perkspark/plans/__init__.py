"""Named jobs: each reads a data folder and returns the DataFrame of one dataset or step."""
