"""Fitted models: regression, survival, trees and multiple imputation."""
