"""Turn chat records of many layouts into training text, with built-in functions only."""
