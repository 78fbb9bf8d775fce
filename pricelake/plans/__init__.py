"""Jobs: each reads the stored tables under a root folder and runs one operator."""
