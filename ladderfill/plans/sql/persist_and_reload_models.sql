SELECT model_key, target, segment, split_feature, cut, intercept, features, coefficients FROM imputation_models
