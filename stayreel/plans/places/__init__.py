"""Place analytics derived from photo data: popularity, centrality and spatial clustering."""
