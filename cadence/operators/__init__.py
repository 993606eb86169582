"""DataFrame operators: play cleaning, sessionizing, fragment merging and ranking."""
