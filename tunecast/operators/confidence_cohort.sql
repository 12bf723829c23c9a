-- Sales rows of confidence 'excellent', matched exactly.
SELECT artist, title, mean_price, downloads, confidence FROM downloads WHERE confidence = 'excellent'
