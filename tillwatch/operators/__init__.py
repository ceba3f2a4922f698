"""DataFrame transformations for the scoring pipeline. They do not write any output."""
