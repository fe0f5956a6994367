"""K-means customer segmentation.

`segmentation` fits a `model`, which `reports`, `centre_sets`, `personas`, `narrative` and `stability`
describe. Internally, `scaling` prepares the features, and `kmeans`, `seeding`, `lloyd`, `per_group`
and `points` implement the distributed fit.
"""
