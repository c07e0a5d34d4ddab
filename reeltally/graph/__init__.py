"""Analytics on the bipartite graph of users and the movies they rated."""
