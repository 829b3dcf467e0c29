"""Template mining: cluster similar log lines and keep the tokens common to each cluster.

Clustering follows Drain, the fixed-depth parser of He, Zhu, Zheng and Lyu (ICWS 2017): only lines with the same token
count and head (leading tokens) are compared, and a line is assigned to the most similar template above a threshold.
"""
