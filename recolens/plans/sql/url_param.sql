-- needs: link_parts
SELECT url, validated_url, video_param FROM link_parts
