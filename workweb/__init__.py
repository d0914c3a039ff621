"""workweb: professional-network graph analytics on Spark DataFrames.

Account exports (connections, invitations, positions, education, languages,
certifications, saved jobs, skills, company follows, profiles) are cleaned,
loaded into node and edge tables of a property graph stored as Parquet, and
analysed with weighted PageRank, Louvain communities and neighbourhood
similarity, all as Spark jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
