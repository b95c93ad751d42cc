"""Vehicle-level analysis: repeat offenders and unreliable number plates."""
